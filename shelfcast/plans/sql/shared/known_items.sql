SELECT item_id, item_name, item_category_id, item_category_name,
       CASE WHEN contains(item_category_name, ' -') THEN split_part(item_category_name, ' -', 1)
            WHEN contains(item_category_name, ' (') THEN split_part(item_category_name, ' (', 1)
            ELSE item_category_name END AS major_category
FROM products JOIN item_categories USING (item_category_id)
