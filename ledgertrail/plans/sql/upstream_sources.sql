-- reads: listing, reach
SELECT account_id, root.src_id AS source_id, min(hops) + 1 AS shortest_chain,
       count(*) AS root_count, sum(root.deal_money) AS root_money
FROM (
    SELECT leg.dst_id AS account_id, root, min(hops) AS hops
    FROM reach WHERE leg.dst_id IN (SELECT account_id FROM listing) GROUP BY ALL
)
GROUP BY ALL
