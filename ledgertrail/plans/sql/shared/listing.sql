-- The distinct accounts of each case.
SELECT DISTINCT case_id, account_id FROM watchlist WHERE account_id IS NOT NULL
