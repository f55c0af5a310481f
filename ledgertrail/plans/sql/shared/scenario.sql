-- The finished scenarios.
-- reads: trace_state
SELECT root, (row_number() OVER (PARTITION BY root.id ORDER BY choices) - 1)::INT AS scenario_no,
       (count(*) OVER (PARTITION BY root.id))::INT AS scenario_count, recorded[-1].level AS depth, recorded, turns
FROM trace_state WHERE len(pending) = 0
