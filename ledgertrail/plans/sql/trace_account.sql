-- reads: trace_report, listing
FROM trace_report WHERE src_id IN (SELECT account_id FROM listing)
