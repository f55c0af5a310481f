-- reads: kept_member
SELECT root.* EXCLUDE (id, scope), combination_no, member_no,
       member.dst_id AS next_dst_id, member.deal_time AS next_time, member.deal_money AS next_money
FROM kept_member
