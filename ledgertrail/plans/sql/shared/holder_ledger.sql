-- The rows between different known holders.
-- reads: usable
SELECT 0 AS scope, payer.holder_id AS src_id, payee.holder_id AS dst_id, deal_time, deal_money
FROM usable
JOIN account_registry payer ON payer.account_id = usable.src_id
JOIN account_registry payee ON payee.account_id = usable.dst_id
WHERE payer.holder_id <> payee.holder_id
