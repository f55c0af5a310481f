-- reads: scenario_turn
SELECT src_id, dst_id, deal_time, deal_money, scenario_no, level, account_id, kept[1].deal_time AS anchor_time, total
FROM scenario_turn WHERE terminal
