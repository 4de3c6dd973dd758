SELECT item_id, item_name, item_category_id FROM products
