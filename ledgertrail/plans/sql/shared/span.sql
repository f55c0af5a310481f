-- The first and last transfer and the length of every chain, without a depth limit.
-- reads: transfer, link
SELECT t AS root, t AS tip, 1 AS length FROM transfer t
UNION
SELECT root, b, length + 1 FROM span JOIN link ON a.id = tip.id
