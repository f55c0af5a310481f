-- The sets that are combinations, numbered per root.
-- reads: subset
SELECT *, (row_number() OVER (PARTITION BY root.id ORDER BY positions) - 1)::INT AS combination_no
FROM subset WHERE NOT extends_match
