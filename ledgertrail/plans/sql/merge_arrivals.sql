-- reads: scenario_turn
SELECT src_id, dst_id, deal_time, deal_money, scenario_no, level, account_id, len(pooled)::INT AS leg_count,
       list_unique([t.src_id FOR t IN pooled])::INT AS sender_count, list_sum([t.deal_money FOR t IN pooled]) AS pooled,
       scenario_turn.pooled[1].deal_time AS first_leg_time
FROM scenario_turn WHERE len(scenario_turn.pooled) > 1
