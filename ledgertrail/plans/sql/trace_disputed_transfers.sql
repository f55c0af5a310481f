-- reads: matched_dispute, transfer, scenario_legs
SELECT dispute_id, scenario_no, leg_no, level, leg_src_id, leg_dst_id, leg_time, leg_money
FROM matched_dispute JOIN transfer USING (id) JOIN scenario_legs USING (src_id, dst_id, deal_time, deal_money)
