SELECT shop_id, item_id, sale_date, item_price
FROM (SELECT DISTINCT shop_id, item_id, sale_date FROM kept_sales)
ASOF LEFT JOIN (SELECT shop_id, item_id, sale_date, max(item_price) AS item_price
                FROM kept_sales WHERE item_price IS NOT NULL GROUP BY ALL)
USING (shop_id, item_id, sale_date)
