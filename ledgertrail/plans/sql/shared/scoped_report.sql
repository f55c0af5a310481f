-- The report with each root's scope. Amounts from ten million or under a thousandth get an exponent.
-- reads: scenario
SELECT root.scope, root.src_id, root.dst_id, strftime(root.deal_time, '%Y-%m-%d %H:%M:%S') AS deal_time,
       root.deal_money, scenario_count AS combine_num, depth AS depth_num,
       'List(' || array_to_string([
           '(' || concat_ws(',', r.level, r.leg.src_id, r.leg.dst_id, epoch_ms(r.leg.deal_time), CASE
               WHEN r.leg.deal_money = 0 THEN '0.0'
               WHEN abs(r.leg.deal_money) >= 1e-3 AND abs(r.leg.deal_money) < 1e7 THEN r.leg.deal_money::VARCHAR
               ELSE regexp_replace([
                   text FOR text IN [printf('%.' || digits || 'e', r.leg.deal_money) FOR digits IN range(1, 17)]
                   IF text::DOUBLE = r.leg.deal_money
               ][1], 'e\+?(-?)0*', 'E\1')
           END) || ')' FOR r IN recorded
       ], ', ') || ')' AS result
FROM scenario
