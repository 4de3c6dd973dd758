SELECT CASE grouping(loc_name, major_category, item_category_id)
            WHEN 7 THEN 'chain' WHEN 5 THEN 'major' WHEN 4 THEN 'category'
            ELSE 'location_major' END AS level,
       year_month, loc_name, major_category, item_category_id,
       sum(item_cnt_month) AS units, sum(sales_month) AS revenue
FROM booked_months JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
GROUP BY year_month, GROUPING SETS (
    (), (major_category), (major_category, item_category_id), (loc_name, major_category))
