-- reads: kept_member
-- with: candidate = funder
SELECT root.* EXCLUDE (id, scope), combination_no, member_no,
       member.src_id AS funder_id, member.deal_time AS funder_time, member.deal_money AS funder_money
FROM kept_member
