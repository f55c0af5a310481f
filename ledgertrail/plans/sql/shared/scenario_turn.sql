-- One row per root, scenario and arrival.
-- reads: scenario
SELECT root.* EXCLUDE (id, scope), scenario_no, turn.*
FROM (SELECT root, scenario_no, unnest(turns) AS turn FROM scenario)
