-- The distinct transfers, with an id that rises in tracing order.
-- reads: ledger
SELECT row_number() OVER (ORDER BY deal_time, src_id, dst_id, deal_money, scope) AS id, *
FROM (SELECT DISTINCT scope, src_id, dst_id, deal_time, deal_money FROM ledger)
