SELECT * REPLACE (shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id) FROM booked_months
