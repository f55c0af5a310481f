-- reads: trace_report
-- with: ledger = corrected_ledger
FROM trace_report
