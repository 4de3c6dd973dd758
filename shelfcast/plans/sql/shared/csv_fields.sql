-- The unquoted fields of each delivered line, null if it is malformed, beside its file's header.
SELECT *, arg_min_null(fields, line_id) FILTER (line_no = 1) OVER (PARTITION BY kind, file_name)
              AS header
FROM (SELECT *,
             CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+')
                  THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                        FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)]
             END AS fields
      FROM (SELECT *, if(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line) || ','
                          AS line
            FROM (SELECT 'sales' AS kind, * FROM sales_csv_lines
                  UNION ALL SELECT 'products', * FROM product_csv_lines)))
