-- reads: first_combinations
-- with: limits = no_floor_limits
FROM first_combinations
