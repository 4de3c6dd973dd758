WITH sold AS (SELECT shop_id, item_id FROM kept_sales WHERE year_month < '201511')
SELECT id, shop_id, item_id,
       EXISTS (FROM sold s WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id) AS has_history,
       shop_id IN (SELECT shop_id FROM sold) AS shop_seen,
       item_id IN (SELECT item_id FROM sold) AS item_seen
FROM forecast_requests r
