-- reads: relay
SELECT a.src_id, a.dst_id AS via_id, b.dst_id,
       count(DISTINCT a.deal_time::DATE)::INT AS day_count, count(*) AS relay_count,
       list_sum([t.deal_money FOR t IN list(DISTINCT b)]) AS onward_money,
       min(a.deal_time) AS first_time, max(b.deal_time) AS last_time
FROM relay GROUP BY a.src_id, a.dst_id, b.dst_id HAVING day_count >= 2
