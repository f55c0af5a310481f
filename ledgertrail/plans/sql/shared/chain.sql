-- Every chain up to the depth limit, with its first and last transfer.
-- reads: transfer, link, limits
SELECT t AS root, t AS tip, [t] AS steps FROM transfer t
UNION ALL
SELECT root, b, list_append(steps, b)
FROM chain JOIN link ON a.id = tip.id
WHERE len(steps) < (SELECT max_depth FROM limits)
