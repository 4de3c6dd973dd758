-- DuckDB does not upper-case a sharp s to SS by itself.
SELECT item_id, name,
       regexp_extract_all(name, '[^\pZ\t-\r\x85]+') AS tokens,
       regexp_extract_all(lower(coalesce(name, '')), '[\pL\pN_]{2,}') AS terms
FROM (SELECT item_id, upper(replace(translate(item_name, '.,"()!', ''), 'ß', 'SS')) AS name
      FROM products)
