-- reads: scenario
SELECT root.deal_time::DATE AS deal_date, depth AS depth_num, count(*) AS scenario_count,
       count(*) FILTER (deepest) AS root_count, coalesce(sum(root.deal_money) FILTER (deepest), 0) AS root_money
FROM (SELECT *, row_number() OVER (PARTITION BY root.id ORDER BY depth DESC) = 1 AS deepest FROM scenario)
GROUP BY ALL
