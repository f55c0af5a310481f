-- reads: span
SELECT root.* EXCLUDE (id, scope), length_ahead, length_behind, last_time
FROM (SELECT root, max(length) AS length_ahead, max(tip.deal_time) AS last_time FROM span GROUP BY ALL)
JOIN (SELECT tip, max(length) AS length_behind FROM span GROUP BY ALL) ON tip.id = root.id
