-- The ledger's usable rows, with the time cut to seconds.
SELECT * REPLACE (date_trunc('second', deal_time) AS deal_time), deal_time AS exact_time
FROM transfers
WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND deal_time IS NOT NULL AND isfinite(deal_money)
