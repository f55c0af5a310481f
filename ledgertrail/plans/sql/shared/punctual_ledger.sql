-- The rows that were booked no later than on their own day.
-- reads: usable
SELECT 0 AS scope, * FROM usable WHERE partition_dt <= strftime(deal_time, '%Y%m%d')::INT
