-- reads: reach
SELECT root.* EXCLUDE (id, scope),
       leg.src_id AS leg_src_id, leg.dst_id AS leg_dst_id, leg.deal_time AS leg_time, leg.deal_money AS leg_money, hops
FROM reach
