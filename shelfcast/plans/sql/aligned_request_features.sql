WITH indicators AS (
    SELECT loc_name, 'loc_' || loc_name AS loc_indicator,
           (row_number() OVER (ORDER BY loc_name) - 2)::INT AS loc_position
    FROM (SELECT DISTINCT loc_name
          FROM history JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
          WHERE loc_name IS NOT NULL)
    QUALIFY loc_position >= 0
)
SELECT id, '11' AS month, shop_id, item_id, shop_terms, loc_indicator, loc_position,
       (SELECT count(*) FROM indicators)::INT AS n_indicators
FROM forecast_requests JOIN shop_attributes USING (shop_id) LEFT JOIN indicators USING (loc_name)
