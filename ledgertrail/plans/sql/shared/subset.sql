-- Every set of up to combine_num candidates whose sum is in the band, and whether a shorter prefix is too.
-- reads: candidate, limits
WITH RECURSIVE grown AS (
    SELECT root, [place] AS positions, [leg] AS members, leg.deal_money AS total, false AS extends_match FROM candidate
    UNION ALL
    SELECT g.root, list_append(positions, place), list_append(members, leg), total + leg.deal_money,
           total > g.root.deal_money * min_scale
    FROM grown g JOIN candidate c ON c.root.id = g.root.id AND place > positions[-1], limits
    WHERE len(positions) < combine_num AND total + leg.deal_money < g.root.deal_money * max_scale
)
SELECT grown.* FROM grown, limits WHERE total > root.deal_money * min_scale AND total < root.deal_money * max_scale
