WITH months AS (
    SELECT shop_id, item_id, year, month, sum(item_cnt_day) AS units
    FROM history SEMI JOIN shops USING (shop_id) SEMI JOIN known_items USING (item_id)
    GROUP BY ALL
), vectors AS (
    SELECT shop_id, item_id, year, sum(if(month = '11', units, 0)) AS label
    FROM months WHERE year < 2015 GROUP BY ALL
    UNION ALL SELECT DISTINCT shop_id, item_id, 2015, NULL FROM forecast_requests
), attributes AS (
    SELECT shop_id, item_id, year, unnest([1, 2, 3]) AS kind,
           unnest(['loc_name_' || loc_name, 'cat_' || item_category_name, 'item_' || item_id]) AS feature
    FROM vectors LEFT JOIN shop_words USING (shop_id) LEFT JOIN known_items USING (item_id)
), indicators AS (
    SELECT feature, 9 + row_number() OVER (ORDER BY kind, feature) AS position
    FROM (SELECT kind, feature FROM attributes WHERE year < 2015 AND feature IS NOT NULL
          GROUP BY kind, feature QUALIFY row_number() OVER (PARTITION BY kind ORDER BY feature) > 1)
), entries AS (
    SELECT shop_id, item_id, year, month::INT - 1 AS position, 'p' || month AS feature, units AS value
    FROM months WHERE month <= '10' AND units <> 0
    UNION ALL SELECT shop_id, item_id, year, position, feature, 1 FROM attributes JOIN indicators USING (feature)
)
SELECT shop_id, item_id, year, label, (SELECT 10 + count(*) FROM indicators)::INT AS n_features,
       position::INT AS position, feature, value
FROM vectors LEFT JOIN entries USING (shop_id, item_id, year)
