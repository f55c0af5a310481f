-- Each dispute with the id of the transfer that it names.
-- reads: transfer
SELECT dispute_id, id
FROM (SELECT * REPLACE (date_trunc('second', deal_time) AS deal_time) FROM disputes)
JOIN transfer USING (src_id, dst_id, deal_time, deal_money)
