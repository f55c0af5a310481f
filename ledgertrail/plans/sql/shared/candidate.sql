-- The candidates at each root's receiver, numbered in tracing order.
-- reads: reach, limits
SELECT root, leg, (row_number() OVER (PARTITION BY root.id ORDER BY leg.id) - 1)::INT AS place
FROM reach, limits
WHERE leg.src_id = root.dst_id AND leg.deal_time BETWEEN root.deal_time AND root.deal_time + wait
  AND leg.deal_money >= min_money AND leg.deal_money >= root.deal_money * single_scale
