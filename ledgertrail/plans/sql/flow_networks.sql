-- reads: link, transfer
WITH RECURSIVE edge AS (
    SELECT a.id AS source, b.id AS target FROM link UNION ALL SELECT b.id, a.id FROM link
), label (id, head_id) USING KEY (id) AS (
    SELECT DISTINCT source, source FROM edge
    UNION ALL
    SELECT target, min(changed.head_id)
    FROM label changed JOIN edge ON source = changed.id JOIN recurring.label known ON known.id = target
    WHERE changed.head_id < known.head_id
    GROUP BY target
)
SELECT member.* EXCLUDE (id, scope), head.src_id AS head_src_id, head.dst_id AS head_dst_id,
       head.deal_time AS head_time, head.deal_money AS head_money, count(*) OVER (PARTITION BY head_id) AS network_size
FROM label JOIN transfer member USING (id) JOIN transfer head ON head.id = head_id
