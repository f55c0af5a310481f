-- reads: usable
SELECT src_id, dst_id, deal_time, deal_money,
       count(*) AS copies, min(booked_at) AS first_booked, max(booked_at) AS last_booked
FROM usable GROUP BY ALL
