SELECT DISTINCT shop_id, item_id, loc_name, shop_terms, item_category_name
FROM kept_sales JOIN shop_attributes USING (shop_id) JOIN known_items USING (item_id)
