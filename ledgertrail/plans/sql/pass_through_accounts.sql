-- reads: transfer, subset
-- with: candidate = follower
SELECT dst_id AS account_id, count(*) AS received_count, sum(deal_money) AS received_money,
       count(*) FILTER (passed) AS passed_count, coalesce(sum(deal_money) FILTER (passed), 0) AS passed_money,
       passed_money / received_money AS passed_share
FROM (SELECT *, id IN (SELECT root.id FROM subset) AS passed FROM transfer WHERE deal_money > 1000)
GROUP BY dst_id
