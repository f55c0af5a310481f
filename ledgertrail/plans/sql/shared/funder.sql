-- The inflows that could have funded each payment, in the shape of candidates.
-- reads: succession, limits
SELECT b AS root, a AS leg, (row_number() OVER (PARTITION BY b.id ORDER BY a.id) - 1)::INT AS place
FROM succession, limits
WHERE b.deal_money > min_money AND a.deal_money > min_money AND a.deal_money > b.deal_money * single_scale
