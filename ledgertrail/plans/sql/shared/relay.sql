-- The pairs where b passes on about all of a.
-- reads: succession, limits
SELECT a, b
FROM succession, limits
WHERE b.deal_money > min_money AND b.deal_money > a.deal_money * min_scale AND b.deal_money < a.deal_money * max_scale
