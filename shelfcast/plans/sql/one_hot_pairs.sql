WITH pairs AS (
    SELECT DISTINCT shop_id, item_id, 'loc_name_' || loc_name AS loc, 'cat_' || item_category_name AS cat
    FROM kept_sales JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
), indicators AS (
    SELECT name, (row_number() OVER (ORDER BY kind, name) - 1)::INT AS position
    FROM (SELECT 1 AS kind, loc AS name FROM pairs WHERE loc > (SELECT min(loc) FROM pairs)
          UNION SELECT 2, cat FROM pairs WHERE cat > (SELECT min(cat) FROM pairs))
)
SELECT shop_id, item_id, l.name AS loc_indicator, l.position AS loc_position,
       c.name AS cat_indicator, c.position AS cat_position,
       (SELECT count(*) FROM indicators)::INT AS n_indicators
FROM pairs LEFT JOIN indicators l ON loc = l.name LEFT JOIN indicators c ON cat = c.name
