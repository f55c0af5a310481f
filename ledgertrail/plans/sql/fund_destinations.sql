-- reads: onward_leg
WITH destination AS (
    SELECT root, scenario_no, scenario_count, leg.dst_id AS account_id, sum(leg.deal_money) AS money
    FROM onward_leg inflow
    WHERE NOT EXISTS (
        FROM onward_leg outflow
        WHERE outflow.root.id = inflow.root.id AND outflow.scenario_no = inflow.scenario_no
          AND outflow.leg.src_id = inflow.leg.dst_id
    )
    GROUP BY ALL
)
SELECT root.* EXCLUDE (id, scope), account_id, count(*)::INT AS supporting_scenarios, scenario_count,
       min(money) AS min_money, max(money) AS max_money
FROM destination GROUP BY ALL
