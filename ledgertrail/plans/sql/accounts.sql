-- reads: transfer
SELECT account_id, sum(sent)::BIGINT AS sent_count, sum(1 - sent)::BIGINT AS received_count,
       min(deal_time) AS first_time, max(deal_time) AS last_time
FROM (
    SELECT src_id AS account_id, 1 AS sent, deal_time FROM transfer
    UNION ALL
    SELECT dst_id, 0, deal_time FROM transfer
)
GROUP BY ALL
