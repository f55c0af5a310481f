-- reads: chain
SELECT account_id, count(*) AS chain_count, count(DISTINCT root.src_id) AS source_count,
       count(DISTINCT tip.dst_id) AS target_count
FROM (SELECT root, tip, unnest(list_distinct([t.src_id FOR t IN steps[2:]])) AS account_id FROM chain)
GROUP BY ALL
