-- reads: usable, transfer, link
WITH booked AS (
    SELECT id, list(partition_dt) AS partitions
    FROM transfer JOIN usable USING (src_id, dst_id, deal_time, deal_money) GROUP BY id
), judged AS (
    SELECT a, b, NOT list_has_any(x.partitions, y.partitions) AS lost
    FROM link JOIN booked x ON x.id = a.id JOIN booked y ON y.id = b.id
)
SELECT a.deal_time::DATE AS deal_date, count(*) AS link_count,
       count(*) FILTER (lost AND b.deal_time::DATE > a.deal_time::DATE) AS lost_overnight,
       count(*) FILTER (lost AND b.deal_time::DATE = a.deal_time::DATE) AS lost_same_day,
       count(DISTINCT a.id) - count(DISTINCT a.id) FILTER (NOT lost) AS cut_off_transfers
FROM judged GROUP BY ALL
