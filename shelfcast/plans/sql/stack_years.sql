SELECT shop_id || '_' || item_id AS shop_item, * EXCLUDE (shop_id, item_id) FROM past_years
