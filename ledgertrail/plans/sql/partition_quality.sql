-- reads: usable
WITH raw AS (
    SELECT partition_dt, count(*) AS row_count,
           count(*) FILTER (src_id IS NULL OR dst_id IS NULL OR deal_time IS NULL OR deal_money IS NULL) AS null_rows
    FROM transfers GROUP BY ALL
), booked AS (
    SELECT partition_dt, src_id, dst_id, deal_time, deal_money, count(*) AS copies,
           rank() OVER (PARTITION BY src_id, dst_id, deal_time, deal_money ORDER BY partition_dt) AS booking_no
    FROM usable GROUP BY partition_dt, src_id, dst_id, deal_time, deal_money
)
SELECT partition_dt, row_count, null_rows,
       (row_count - null_rows - coalesce(sum(copies), 0))::BIGINT AS non_finite_rows,
       count(copies) AS transfer_count, coalesce(sum(copies - 1), 0)::BIGINT AS repeat_rows,
       count(*) FILTER (booking_no > 1) AS rebooked,
       count(*) FILTER (strftime(deal_time, '%Y%m%d')::INT < partition_dt) AS late,
       count(*) FILTER (src_id = dst_id) AS self_transfers, count(*) FILTER (deal_money <= 0) AS non_positive
FROM raw LEFT JOIN booked USING (partition_dt)
GROUP BY partition_dt, row_count, null_rows
