-- reads: chain
SELECT root.* EXCLUDE (id, scope), len(steps)::INT AS chain_length,
       [{'src_id': t.src_id, 'dst_id': t.dst_id, 'deal_time': t.deal_time, 'deal_money': t.deal_money}
        FOR t IN steps] AS chain
FROM chain
