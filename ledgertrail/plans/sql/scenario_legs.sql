-- reads: trace_scenarios
SELECT * EXCLUDE (legs, leg), leg.level,
       leg.src_id AS leg_src_id, leg.dst_id AS leg_dst_id, leg.deal_time AS leg_time, leg.deal_money AS leg_money
FROM (SELECT *, (generate_subscripts(legs, 1) - 1)::INT AS leg_no, unnest(legs) AS leg FROM trace_scenarios)
