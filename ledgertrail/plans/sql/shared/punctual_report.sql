-- The report without the late rows.
-- reads: trace_report
-- with: ledger = punctual_ledger
FROM trace_report
