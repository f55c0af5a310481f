WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrence AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS total FROM occurrence GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), origin AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, total, coalesce(here, 0) AS here
    FROM origin JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS here FROM occurrence GROUP BY ALL) USING (lang, source, term)
), profile AS MATERIALIZED (
    SELECT lang, source, term, here,
        1 + 1000000000::HUGEINT * (here + 2) // sum(here + 2) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000::HUGEINT * (total + 2) // sum(total + 2) OVER (PARTITION BY lang, source) AS q
    FROM counted
), distance AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM profile a JOIN profile b USING (lang, term) GROUP BY ALL
), finding AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT a.*, b.source AS item FROM origin a JOIN origin b ON a.lang = b.lang AND a.source != b.source)
    LEFT JOIN distance USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM profile WHERE here > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM finding
QUALIFY part = 'pair' OR rank <= 10
