-- The report of each partition on its own.
-- reads: scoped_report
-- with: ledger = daily_ledger
SELECT * RENAME (scope AS partition_dt) FROM scoped_report
