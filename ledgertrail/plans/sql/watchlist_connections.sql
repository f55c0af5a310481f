-- reads: listing, reach
SELECT payer.case_id AS from_case, payee.case_id AS to_case, min(hops) + 1 AS shortest_chain,
       count(DISTINCT root.id) AS root_count, min(leg.deal_time) AS first_arrival
FROM reach JOIN listing payer ON payer.account_id = root.src_id JOIN listing payee ON payee.account_id = leg.dst_id
WHERE payer.case_id <> payee.case_id
GROUP BY ALL
