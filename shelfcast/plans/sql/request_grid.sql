SELECT row_number() OVER (ORDER BY shop_id, item_id) - 1 AS id, shop_id, item_id
FROM (SELECT DISTINCT shop_id FROM kept_sales WHERE year_month = '201510'),
     (SELECT DISTINCT item_id FROM kept_sales WHERE year_month = '201510')
