-- Per scenario, the distinct transfers recorded below the root.
-- reads: scenario
SELECT root, scenario_no, scenario_count, depth, r.leg AS leg, min(r.level) AS level
FROM (SELECT *, unnest(recorded) AS r FROM scenario) WHERE r.level > 0 GROUP BY ALL
