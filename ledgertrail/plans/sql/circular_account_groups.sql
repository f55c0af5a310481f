-- reads: relay_edge
WITH RECURSIVE edge AS (
    SELECT DISTINCT src_id, dst_id FROM relay_edge
), path AS (
    FROM edge
    UNION
    SELECT path.src_id, edge.dst_id FROM path JOIN edge ON edge.src_id = path.dst_id
)
SELECT there.src_id AS account_id, min(there.dst_id) AS group_id, count(*) AS group_size
FROM path there JOIN path back ON back.src_id = there.dst_id AND back.dst_id = there.src_id
GROUP BY ALL
