-- reads: chain
SELECT root.src_id AS account_id, count(DISTINCT root.id) AS root_count, count(*) AS chain_count,
       max(len(steps))::INT AS longest_chain, count(DISTINCT tip.dst_id) AS end_accounts
FROM chain GROUP BY ALL
