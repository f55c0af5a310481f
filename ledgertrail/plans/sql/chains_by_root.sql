-- reads: chain
SELECT root.* EXCLUDE (id, scope), count(*) AS chain_count, list(
    [{'src_id': t.src_id, 'dst_id': t.dst_id, 'deal_time': t.deal_time, 'deal_money': t.deal_money} FOR t IN steps]
    ORDER BY [t.id FOR t IN steps]
) AS chains
FROM chain GROUP BY ALL
