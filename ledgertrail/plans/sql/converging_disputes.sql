-- reads: matched_dispute, reach
SELECT account_id, count(DISTINCT root.src_id) AS sender_count, count(*) AS disputed_count,
       sum(root.deal_money) AS disputed_money, min(hops) + 1 AS shortest_chain
FROM (
    SELECT leg.dst_id AS account_id, root, min(hops) AS hops
    FROM reach WHERE root.id IN (SELECT id FROM matched_dispute) GROUP BY ALL
)
GROUP BY ALL HAVING sender_count >= 2
