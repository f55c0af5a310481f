-- Each pass recomputes every share from the previous pass. The longest chain bounds the passes needed.
-- reads: listing, transfer, link, span
WITH RECURSIVE watched AS (
    SELECT id FROM transfer WHERE deal_money > 0 AND src_id IN (SELECT account_id FROM listing)
), weight AS (
    SELECT a.id AS source, b.id AS target, a.deal_money / sum(a.deal_money) OVER (PARTITION BY b.id) AS part
    FROM link WHERE a.deal_money > 0 AND b.id NOT IN (FROM watched)
    UNION ALL
    SELECT id, id, 1 FROM watched
), estimate AS (
    SELECT (SELECT max(length) FROM span) AS passes_left, id, 1::DOUBLE AS share FROM watched
    UNION ALL
    SELECT passes_left - 1, target, sum(share * part)
    FROM estimate JOIN weight ON source = id WHERE passes_left > 0 GROUP BY ALL
)
SELECT src_id, dst_id, deal_time, deal_money, share, share * deal_money AS tainted_money
FROM estimate JOIN transfer USING (id) WHERE passes_left = 0
