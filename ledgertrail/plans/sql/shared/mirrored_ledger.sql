-- Every payment reversed, with time running backwards.
-- reads: usable
SELECT 0 AS scope, dst_id AS src_id, src_id AS dst_id, make_timestamp(-epoch_us(deal_time)) AS deal_time, deal_money
FROM usable
