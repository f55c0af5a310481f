-- The thresholds of the run with custom limits.
SELECT 0.7::FLOAT::DOUBLE AS min_scale, 1.3::FLOAT::DOUBLE AS max_scale, 500 AS min_money,
       0.05::FLOAT::DOUBLE AS single_scale, 4 AS combine_num, 2 AS combine_count, 4 AS max_depth,
       INTERVAL 8 HOUR AS wait
