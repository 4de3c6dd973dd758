-- For pairs that fit in one row.
WITH turns AS (
    SELECT DISTINCT conv_id, side, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM preferences WHERE conv_id IS NOT NULL AND side IN ('chosen', 'rejected')
), placed AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
        row_number() OVER (PARTITION BY conv_id, side ORDER BY turn NULLS FIRST, role, text) AS place
    FROM turns
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY conv_id, place, role, text) = 2 AS agrees FROM placed
), forked AS (
    SELECT *, if(bool_and(agrees) OVER (PARTITION BY conv_id, side ORDER BY place), 'prompt', side) AS part
    FROM compared
), spanned AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY place) - 1 AS stop,
        if(role = 'assistant', (stop - 10 - length(text)) || ':' || stop, NULL) AS span
    FROM forked WHERE (part, side) <> ('prompt', 'rejected')
)
SELECT conv_id, 0::BIGINT AS first_turn, false AS is_continued,
    ['identical', 'one_sided', 'paired'][1 + count(DISTINCT nullif(part, 'prompt'))] AS status,
    count_if(part = 'prompt')::INTEGER AS n_prompt_turns,
    coalesce(string_agg(rendered, '' ORDER BY place) FILTER (part = 'prompt'), '') AS prompt,
    coalesce(string_agg(rendered, '' ORDER BY place) FILTER (part = 'chosen'), '') AS chosen,
    coalesce(string_agg(rendered, '' ORDER BY place) FILTER (part = 'rejected'), '') AS rejected,
    coalesce(string_agg(span, ',' ORDER BY place) FILTER (part = 'chosen'), '') AS chosen_mask,
    coalesce(string_agg(span, ',' ORDER BY place) FILTER (part = 'rejected'), '') AS rejected_mask
FROM spanned
GROUP BY conv_id
