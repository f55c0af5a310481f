-- reads: succession, limits
SELECT a.* EXCLUDE (id, scope), count(*) AS piece_count, sum(b.deal_money) AS piece_money,
       count(DISTINCT b.dst_id) AS receiver_count
FROM succession, limits
WHERE a.deal_money > min_money AND b.deal_money > 0 AND b.deal_money <= min_money
GROUP BY a, min_scale, max_scale
HAVING piece_count >= 2 AND piece_money > a.deal_money * min_scale AND piece_money < a.deal_money * max_scale
