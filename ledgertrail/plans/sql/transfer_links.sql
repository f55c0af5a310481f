-- reads: link
SELECT a.* EXCLUDE (id, scope), b.dst_id AS next_dst_id, b.deal_time AS next_time, b.deal_money AS next_money,
       date_diff('second', a.deal_time, b.deal_time) AS wait_seconds
FROM link
