-- reads: subset
-- with: candidate = follower
WITH best AS (
    SELECT root, members, list_sum([round(t.deal_money * 100) FOR t IN members]) AS cents,
           abs(cents - round(root.deal_money * 100))::BIGINT AS gap_cents
    FROM subset
    QUALIFY row_number() OVER (PARTITION BY root.id ORDER BY gap_cents, len(positions), positions) = 1
)
SELECT root.* EXCLUDE (id, scope), member_no,
       member.dst_id AS next_dst_id, member.deal_time AS next_time, member.deal_money AS next_money, gap_cents
FROM (SELECT *, (generate_subscripts(members, 1) - 1)::INT AS member_no, unnest(members) AS member FROM best)
