-- reads: scenario_legs
-- with: ledger = mirrored_ledger
SELECT dst_id AS src_id, src_id AS dst_id, make_timestamp(-epoch_us(deal_time)) AS deal_time, deal_money,
       scenario_no, leg_no, level, leg_dst_id AS leg_src_id, leg_src_id AS leg_dst_id,
       make_timestamp(-epoch_us(leg_time)) AS leg_time, leg_money
FROM scenario_legs WHERE level > 0
