-- reads: chain
SELECT root.* EXCLUDE (id, scope), tip.dst_id AS collector_id, count(DISTINCT tip.src_id) AS intermediary_count,
       sum(tip.deal_money) AS gathered_money, max(tip.deal_time) AS last_time
FROM (SELECT DISTINCT root, tip FROM chain WHERE len(steps) = 3)
GROUP BY ALL HAVING intermediary_count >= 2
