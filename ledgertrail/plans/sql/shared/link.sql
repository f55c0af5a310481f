-- The pairs where b follows a.
-- reads: succession, limits
SELECT a, b FROM succession, limits WHERE b.deal_money > min_money AND b.deal_money > a.deal_money * single_scale
