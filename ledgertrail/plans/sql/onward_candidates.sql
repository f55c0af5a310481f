-- reads: candidate
SELECT root.* EXCLUDE (id, scope), place AS candidate_no,
       leg.dst_id AS next_dst_id, leg.deal_time AS next_time, leg.deal_money AS next_money
FROM candidate
