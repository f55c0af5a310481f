-- reads: relay
SELECT coalesce(payer.bank_code, 'unknown') AS from_bank, coalesce(middle.bank_code, 'unknown') AS via_bank,
       coalesce(payee.bank_code, 'unknown') AS to_bank,
       count(*) AS relay_count, count(DISTINCT a.dst_id) AS via_accounts,
       list_sum([t.deal_money FOR t IN list(DISTINCT b)]) AS onward_money
FROM relay
LEFT JOIN account_registry payer ON payer.account_id = a.src_id
LEFT JOIN account_registry middle ON middle.account_id = a.dst_id
LEFT JOIN account_registry payee ON payee.account_id = b.dst_id
GROUP BY from_bank, via_bank, to_bank
