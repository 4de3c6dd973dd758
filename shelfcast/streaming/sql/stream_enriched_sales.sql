SELECT sale_date, year_month, shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id,
       item_price, item_cnt_day, item_price * item_cnt_day AS sales_day,
       loc_name, item_category_name, major_category
FROM kept_sales JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
