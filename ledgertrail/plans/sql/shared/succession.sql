-- Every transfer b that leaves the receiver of a transfer a strictly inside the window.
-- reads: transfer, limits
SELECT a, b
FROM transfer a
JOIN transfer b ON b.scope = a.scope AND b.src_id = a.dst_id
WHERE b.deal_time > a.deal_time AND b.deal_time < a.deal_time + (SELECT wait FROM limits)
