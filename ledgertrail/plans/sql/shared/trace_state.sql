-- Every scenario after each of its turns.
-- reads: reach, limits
SELECT root, list(leg ORDER BY leg.id) AS reachable, []::BIGINT[] AS choices,
       [{'level': 0, 'leg': root}] AS pending,
       [{'level': 0, 'leg': root}][:0] AS recorded,
       [{'level': 0, 'account_id': root.dst_id, 'pooled': [root], 'kept': [root], 'carried': [0::DOUBLE],
         'total': 0::DOUBLE, 'terminal': false, 'matched': false}][:0] AS turns
FROM reach GROUP BY root
UNION ALL
SELECT root, reachable, list_append(choices, choice),
       [p FOR p IN pending IF p.leg.dst_id <> account]
           || [{'level': arrival_level + 1, 'leg': candidates[i]} FOR i IN coalesce(combinations[choice].places, [])],
       recorded || [{'level': arrival_level, 'leg': t} FOR t IN kept],
       list_append(turns, {'level': arrival_level, 'account_id': account, 'pooled': pooled, 'kept': kept,
                           'carried': carried, 'total': total, 'terminal': len(kept) > 0 AND len(candidates) = 0,
                           'matched': len(combinations) > 0})
FROM (
    WITH head AS (
        SELECT *, pending[1].level AS arrival_level, pending[1].leg.dst_id AS account
        FROM trace_state, limits WHERE len(pending) > 0
    ), pool AS (
        SELECT *, [p.leg FOR p IN pending IF p.leg.dst_id = account] AS pooled,
               [t.total FOR t IN turns IF t.terminal AND t.account_id = account] AS carried,
               [r.leg FOR r IN recorded IF r.level < arrival_level] AS history
        FROM head
    ), arrival AS (
        SELECT *, list_reduce([t.deal_money FOR t IN pooled] || carried, lambda x, y: x + y) AS total,
               list_filter(pooled, lambda t, i: len([o FOR o IN pooled[:i] IF o.id = t.id]) > len(
                   [o FOR o IN history IF (o.src_id, o.deal_time, o.deal_money) = (t.src_id, t.deal_time, t.deal_money)]
               )) AS kept
        FROM pool
    ), offer AS (
        SELECT *, [
            t FOR t IN reachable
            IF t.src_id = account AND t.deal_time BETWEEN kept[1].deal_time AND kept[1].deal_time + wait
               AND t.deal_money >= min_money AND t.deal_money >= total * single_scale
        ] AS candidates
        FROM arrival
    ), search AS (
        SELECT *, list_filter(list_reduce(
            [[{'places': []::BIGINT[], 'sum': 0::DOUBLE}] FOR n IN range(combine_num + 1)],
            lambda sets, unused: flatten([
                CASE WHEN s.sum > total * min_scale THEN [s] ELSE [
                    {'places': list_append(s.places, i), 'sum': s.sum + candidates[i].deal_money}
                    FOR i IN range(coalesce(s.places[-1], 0) + 1, len(candidates) + 1)
                    IF s.sum + candidates[i].deal_money < total * max_scale
                ] END FOR s IN sets
            ])
        ), lambda s: s.sum > total * min_scale AND len(s.places) > 0)[:combine_count] AS combinations
        FROM offer
    )
    SELECT *, unnest(range(1, greatest(len(combinations), 1) + 1)) AS choice FROM search
)
