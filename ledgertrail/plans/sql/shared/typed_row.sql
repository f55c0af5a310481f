-- Text rows as typed transfers or as a fault.
-- reads: text_row
WITH attempt AS (
    SELECT row_id, well_formed,
           CASE WHEN payer SIMILAR TO '[+-]?[0-9]+' THEN try_cast(payer AS BIGINT) END AS src_id,
           CASE WHEN payee SIMILAR TO '[+-]?[0-9]+' THEN try_cast(payee AS BIGINT) END AS dst_id,
           CASE WHEN strftime(try_strptime(paid_at[:19], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = paid_at[:19]
                THEN try_cast(paid_at[:19] AS TIMESTAMP) END AS deal_time,
           CASE WHEN trim(amount) SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                THEN try_cast(amount AS DOUBLE) END AS deal_money
    FROM text_row
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'json' WHEN src_id IS NULL THEN 'src_id' WHEN dst_id IS NULL THEN 'dst_id'
                   WHEN deal_time IS NULL THEN 'deal_time'
                   WHEN isfinite(deal_money) IS NOT TRUE THEN 'deal_money' END AS fault
    FROM attempt
)
SELECT row_id, src_id, dst_id, deal_time, deal_money, fault FROM judged WHERE fault IS NULL
UNION ALL
SELECT row_id, NULL, NULL, NULL, NULL, fault FROM judged WHERE fault IS NOT NULL
