SELECT date_block_num, year, month, year_month,
       shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id,
       item_cnt_month, avg_price, sales_month,
       loc_name, shop_terms, item_name, item_category_id, item_category_name, major_category
FROM booked_months JOIN shop_attributes USING (shop_id) JOIN known_items USING (item_id)
