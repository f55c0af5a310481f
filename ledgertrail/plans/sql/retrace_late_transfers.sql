-- reads: punctual_report, trace_report
WITH old AS (
    SELECT src_id, dst_id, deal_time, deal_money, list(result ORDER BY result) AS results, max(depth_num) AS depth
    FROM punctual_report GROUP BY ALL
), new AS (
    SELECT src_id, dst_id, deal_time, deal_money, list(result ORDER BY result) AS results, max(depth_num) AS depth
    FROM trace_report GROUP BY ALL
)
SELECT src_id, dst_id, deal_time::TIMESTAMP AS deal_time, deal_money,
       if(old.results IS NULL, 'new', 'changed') AS change,
       len(old.results)::INT AS old_scenarios, len(new.results)::INT AS new_scenarios,
       old.depth AS old_depth, new.depth AS new_depth
FROM new LEFT JOIN old USING (src_id, dst_id, deal_time, deal_money)
WHERE old.results IS DISTINCT FROM new.results
