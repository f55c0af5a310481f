-- reads: scenario
SELECT root.* EXCLUDE (id, scope), scenario_no, [
    {'level': r.level, 'src_id': r.leg.src_id, 'dst_id': r.leg.dst_id,
     'deal_time': r.leg.deal_time, 'deal_money': r.leg.deal_money}
    FOR r IN recorded
] AS legs
FROM scenario
