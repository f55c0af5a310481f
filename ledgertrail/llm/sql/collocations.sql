WITH piece AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS text
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(text, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size FROM piece
), counted AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words FROM worded)
    GROUP BY ALL
), candidate AS MATERIALIZED (
    SELECT * FROM counted WHERE len(words) > 1 AND f >= 10
), weakest AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidate) c
    JOIN counted head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counted tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([words[: 2], words[2 :]]) AS words, f FROM candidate WHERE len(words) = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.lang = w.lang AND i.words = w.words AND 100 * i.f >= 50 * w.a)
QUALIFY rank <= 2000
