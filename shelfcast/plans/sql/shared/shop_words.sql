-- DuckDB does not upper-case a sharp s to SS by itself.
SELECT shop_id,
       regexp_extract_all(name, '[^\pZ\t-\r\x85]+')[1] AS loc_name,
       regexp_extract_all(lower(coalesce(name, '')), '[\pL\pN_]{2,}') AS terms
FROM (SELECT shop_id, upper(replace(translate(shop_name, '.,"()!', ''), 'ß', 'SS')) AS name
      FROM shops)
