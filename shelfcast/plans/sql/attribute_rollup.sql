SELECT year, month, year_month, shop_id, item_id, loc_name, shop_terms, item_cnt_month
FROM pair_months JOIN shop_attributes USING (shop_id) JOIN known_items USING (item_id)
