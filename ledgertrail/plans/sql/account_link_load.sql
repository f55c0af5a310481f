-- reads: accounts, link
WITH degree AS (
    SELECT a.dst_id AS account_id, count(*) OVER (PARTITION BY a.id) AS followers,
           count(*) OVER (PARTITION BY b.id) AS predecessors
    FROM link
)
SELECT account_id, received_count, sent_count, count(followers) AS link_count,
       coalesce(max(followers), 0) AS max_followers, coalesce(max(predecessors), 0) AS max_predecessors
FROM accounts LEFT JOIN degree USING (account_id)
WHERE received_count > 0 AND sent_count > 0
GROUP BY ALL
