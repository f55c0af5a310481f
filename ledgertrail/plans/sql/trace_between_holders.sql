-- reads: trace_report
-- with: ledger = holder_ledger
FROM trace_report
