WITH texts AS (
    SELECT is_item, id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
        row_number() OVER () AS text_no
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), split AS (
    SELECT *, regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        regexp_extract_all(body, '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS steps
    FROM texts
), placed AS (
    SELECT is_item, id, place, word, n_words, sum(length(step)) OVER own AS stop,
        list(word) OVER (own ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM (
        SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word, unnest(steps) AS step,
            generate_subscripts(words, 1) AS place
        FROM split
    )
    WINDOW own AS (PARTITION BY text_no ORDER BY place)
), windows AS (
    SELECT id AS item_id, phrase FROM placed WHERE is_item AND len(phrase) = least(n_words, 10)
), occurrences AS (
    SELECT id, item_id, place, size
    FROM (SELECT id, place, size, phrase[:size] AS phrase FROM placed, (SELECT DISTINCT len(phrase) AS size FROM windows)
        WHERE NOT is_item AND size <= len(phrase))
    JOIN windows USING (phrase)
), hits AS (
    SELECT id, stop - length(word) AS start, stop, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run
    FROM (SELECT DISTINCT id, unnest(range(place, place + size)) AS place FROM occurrences)
    JOIN placed USING (id, place) WHERE NOT is_item
), merged AS (
    SELECT id, sum(n) AS n_hit, string_agg(start || ':' || stop, ',' ORDER BY start) AS spans
    FROM (SELECT id, count(*) AS n, min(start) AS start, max(stop) AS stop FROM hits GROUP BY id, run) GROUP BY id
), listed AS (
    SELECT id, count(item) AS n_items, string_agg(item, ',' ORDER BY item) AS items
    FROM (SELECT DISTINCT id, item_id::VARCHAR AS item FROM occurrences) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(merged.n_hit, 0)::BIGINT AS n_hit,
    coalesce(listed.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    merged.n_hit IS NOT NULL AS contaminated, coalesce(merged.spans, '') AS spans
FROM split LEFT JOIN merged USING (id) LEFT JOIN listed USING (id)
WHERE NOT is_item
