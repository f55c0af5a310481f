-- The rows to trace. Transfers link only within one scope.
-- reads: usable
SELECT 0 AS scope, * FROM usable
