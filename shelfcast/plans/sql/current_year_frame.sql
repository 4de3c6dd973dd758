SELECT shop_id || '_' || item_id AS shop_item, * EXCLUDE (shop_id, item_id, year, p11)
FROM series_years
WHERE year = 2015
