-- reads: scenario
SELECT root.* EXCLUDE (id, scope), scenario_count, count(DISTINCT recorded)::INT AS distinct_count,
       min(depth) AS min_depth, max(depth) AS max_depth
FROM scenario GROUP BY ALL
