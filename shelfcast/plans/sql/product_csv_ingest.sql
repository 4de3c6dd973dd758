WITH bound AS (
    SELECT *, fields[list_position(header, 'item_name')] AS name,
           [fields[list_position(header, c)] FOR c IN ['item_id', 'item_category_id']] AS ids
    FROM csv_fields
    WHERE kind = 'products' AND line_no > 1 AND raw_line <> ''
), checked AS (
    SELECT *,
           CASE WHEN list_sort(header) IS DISTINCT FROM ['item_category_id', 'item_id', 'item_name']
                     THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM 3 THEN 'bad_shape'
                WHEN [v FOR v IN ids IF NOT regexp_full_match(v, '-?[0-9]+')
                      OR v IS NOT NULL AND try_cast(v AS BIGINT) IS NULL] <> []
                     THEN 'bad_number'
                WHEN ids[1] IS NULL THEN 'missing_id'
                ELSE 'ok' END AS status
    FROM bound
)
SELECT line_id, file_name, status,
       CASE WHEN status = 'ok' THEN ids[1]::BIGINT END AS item_id,
       CASE WHEN status = 'ok' THEN name END AS item_name,
       CASE WHEN status = 'ok' THEN ids[2]::BIGINT END AS item_category_id
FROM checked
