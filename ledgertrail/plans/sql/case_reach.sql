-- reads: listing, span
SELECT case_id, tip.dst_id AS account_id, min(length) AS shortest_chain, min(tip.deal_time) AS first_arrival
FROM span JOIN listing ON listing.account_id = root.src_id
GROUP BY case_id, tip.dst_id
