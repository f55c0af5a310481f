-- reads: usable
SELECT src_id, dst_id, deal_time, deal_money, correction_id
FROM (
    SELECT src_id, dst_id, deal_time, deal_money, 'add' AS change_kind FROM usable
    UNION ALL BY NAME
    SELECT * REPLACE (date_trunc('second', deal_time) AS deal_time)
    FROM transfer_corrections
    WHERE change_kind IN ('add', 'void')
      AND src_id IS NOT NULL AND dst_id IS NOT NULL AND deal_time IS NOT NULL AND isfinite(deal_money)
)
QUALIFY change_kind = 'add' AND row_number() OVER (
    PARTITION BY src_id, dst_id, deal_time, deal_money ORDER BY issued_at DESC NULLS LAST, correction_id DESC
) = 1
