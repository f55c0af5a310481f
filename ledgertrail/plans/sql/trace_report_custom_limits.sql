-- reads: trace_report
-- with: limits = wide_net_limits
FROM trace_report
