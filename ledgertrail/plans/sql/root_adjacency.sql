-- reads: reach
SELECT root.* EXCLUDE (id, scope), leg.src_id AS account_id,
       list({'dst_id': leg.dst_id, 'deal_time': leg.deal_time, 'deal_money': leg.deal_money}
            ORDER BY leg.id) AS outgoing,
       count(*)::INT AS out_count
FROM reach GROUP BY ALL
