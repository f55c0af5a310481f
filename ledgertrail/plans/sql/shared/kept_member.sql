-- The members of each root's first combinations.
-- reads: combination, limits
SELECT root, combination_no, (generate_subscripts(members, 1) - 1)::INT AS member_no, unnest(members) AS member
FROM combination, limits WHERE combination_no < combine_count
