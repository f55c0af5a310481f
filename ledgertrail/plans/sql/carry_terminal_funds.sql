-- reads: scenario_turn
SELECT src_id, dst_id, deal_time, deal_money, scenario_no, level, account_id, len(carried)::INT AS terminal_count,
       list_sum([t.deal_money FOR t IN pooled]) AS own_total, list_sum(carried) AS carried, total
FROM scenario_turn WHERE len(scenario_turn.carried) > 0
