-- The default thresholds. The ratios are 32-bit floats, widened.
SELECT 0.8::FLOAT::DOUBLE AS min_scale, 1.2::FLOAT::DOUBLE AS max_scale, 1000 AS min_money,
       0.1::FLOAT::DOUBLE AS single_scale, 3 AS combine_num, 3 AS combine_count, 5 AS max_depth,
       INTERVAL 6 HOUR AS wait
