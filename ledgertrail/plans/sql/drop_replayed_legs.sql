-- reads: scenario_turn
SELECT src_id, dst_id, deal_time, deal_money, scenario_no, level, account_id,
       (len(pooled) - len(kept))::INT AS legs_removed, len(kept)::INT AS legs_left, total
FROM scenario_turn WHERE len(kept) < len(pooled)
