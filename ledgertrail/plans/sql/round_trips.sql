-- reads: chain
SELECT root.* EXCLUDE (id, scope), sum(trips)::BIGINT AS trip_count, min(shortest)::INT AS shortest_trip,
       min(tip.deal_time) AS first_return, sum(tip.deal_money) AS returned_money
FROM (
    SELECT root, tip, count(*) AS trips, min(len(steps)) AS shortest
    FROM chain WHERE len(steps) > 1 AND list_position([t.dst_id FOR t IN steps], root.src_id) = len(steps) GROUP BY ALL
)
GROUP BY ALL
