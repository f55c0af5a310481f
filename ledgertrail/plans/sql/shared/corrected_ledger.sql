-- The transfers that are left after all corrections.
-- reads: apply_corrections
SELECT 0 AS scope, * FROM apply_corrections
