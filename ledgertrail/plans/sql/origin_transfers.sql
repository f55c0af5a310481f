-- reads: onward_leg
SELECT root.* EXCLUDE (id, scope), count(DISTINCT leg.id) AS onward_count, count(DISTINCT leg.dst_id) AS account_count,
       max(depth) AS max_depth, max(leg.deal_time) AS last_time
FROM onward_leg WHERE root.id NOT IN (SELECT leg.id FROM onward_leg) GROUP BY ALL
