SELECT sale_date, date_block_num, year, month, year_month,
       shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id,
       item_price, item_cnt_day, item_price * item_cnt_day AS sales_day,
       loc_name, shop_terms, item_name, item_category_id, item_category_name, major_category
FROM kept_sales JOIN shop_attributes USING (shop_id) JOIN known_items USING (item_id)
