WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT doc_id, n, place, word,
        list(word) OVER (PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS gram
    FROM placed, (VALUES (3), (5), (7), (10)) lengths(n)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, n, gram) > 1 AS repeats FROM grams
), covered AS (
    SELECT doc_id, n, word FROM counted
    QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id, n ORDER BY place ROWS n - 1 PRECEDING)
), in_grams AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS n_words_3, sum(length(word)) FILTER (n = 5) AS chars_5,
        sum(length(word)) FILTER (n = 7) AS chars_7, sum(length(word)) FILTER (n = 10) AS chars_10
    FROM covered GROUP BY doc_id
), lines AS (
    SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) - 1 AS n_later
    FROM (SELECT doc_id, unnest(split(body, chr(10))) AS line FROM texts) GROUP BY doc_id, line
), in_lines AS (
    SELECT doc_id, sum(n_later) AS n_lines, sum(n_later * chars) AS line_chars FROM lines WHERE chars > 0 GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(n_lines, 0)::BIGINT AS n_dup_lines, coalesce(n_words_3, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(line_chars, 0) / greatest(word_chars, 1) AS line_coverage,
        coalesce(chars_5, 0) / greatest(word_chars, 1) AS coverage_5,
        coalesce(chars_7, 0) / greatest(word_chars, 1) AS coverage_7,
        coalesce(chars_10, 0) / greatest(word_chars, 1) AS coverage_10
    FROM texts LEFT JOIN in_grams USING (doc_id) LEFT JOIN in_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND 4 * n_symbols <= n_words AND line_coverage <= 0.25
        AND coverage_5 <= 0.45 AND coverage_7 <= 0.42 AND coverage_10 <= 0.40 AS kept,
    line_coverage, coverage_5, coverage_7, coverage_10
FROM measures
