WITH bound AS (
    SELECT *, fields[list_position(header, 'date')] AS day,
           [fields[list_position(header, c)] FOR c IN ['date_block_num', 'shop_id', 'item_id']] AS ids,
           [fields[list_position(header, c)] FOR c IN ['item_price', 'item_cnt_day']] AS amounts
    FROM csv_fields
    WHERE kind = 'sales' AND line_no > 1 AND raw_line <> ''
), checked AS (
    SELECT *,
           CASE WHEN list_sort(header) IS DISTINCT FROM
                     ['date', 'date_block_num', 'item_cnt_day', 'item_id', 'item_price', 'shop_id']
                     THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM 6 THEN 'bad_shape'
                WHEN [v FOR v IN ids IF NOT regexp_full_match(v, '-?[0-9]+')
                      OR v IS NOT NULL AND try_cast(v AS BIGINT) IS NULL] <> []
                     OR [v FOR v IN amounts IF NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')] <> []
                     THEN 'bad_number'
                WHEN try_strptime(day, '%d.%m.%Y') IS NULL
                     OR NOT regexp_full_match(day, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                     THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM bound
)
SELECT line_id, file_name, status,
       CASE WHEN status = 'ok' THEN try_strptime(day, '%d.%m.%Y')::DATE END AS sale_date,
       CASE WHEN status = 'ok' THEN ids[1]::BIGINT END AS date_block_num,
       CASE WHEN status = 'ok' THEN ids[2]::BIGINT END AS shop_id,
       CASE WHEN status = 'ok' THEN ids[3]::BIGINT END AS item_id,
       CASE WHEN status = 'ok' THEN amounts[1]::DOUBLE END AS item_price,
       CASE WHEN status = 'ok' THEN amounts[2]::DOUBLE END AS item_cnt_day
FROM checked
