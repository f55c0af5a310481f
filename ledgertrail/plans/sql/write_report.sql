-- reads: trace_report
FROM trace_report AS renamed (payer, payee, paid_at, amount, scenarios, depth, legs)
