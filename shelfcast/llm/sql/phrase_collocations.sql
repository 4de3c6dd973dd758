WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, [w1] AS words, count(*) AS f FROM places GROUP BY lang, w1
    UNION ALL SELECT lang, [w1, w2], count(*) FROM places WHERE w2 IS NOT NULL GROUP BY lang, w1, w2
    UNION ALL SELECT lang, [w1, w2, w3], count(*) FROM places WHERE w3 IS NOT NULL GROUP BY lang, w1, w2, w3
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), around AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, l.f AS l, r.f AS r,
           (1000000::HUGEINT * c.a * c.a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    ANTI JOIN around ON around.lang = c.lang AND around.words = c.words AND 100 * around.a >= 50 * c.a
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
