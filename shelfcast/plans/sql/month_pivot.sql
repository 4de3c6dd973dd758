SELECT year_month, shop_id, item_id, loc_name, shop_terms, item_category_name,
       avg(item_cnt_month) FILTER (month = '01') AS m01,
       avg(item_cnt_month) FILTER (month = '02') AS m02,
       avg(item_cnt_month) FILTER (month = '03') AS m03,
       avg(item_cnt_month) FILTER (month = '04') AS m04,
       avg(item_cnt_month) FILTER (month = '05') AS m05,
       avg(item_cnt_month) FILTER (month = '06') AS m06,
       avg(item_cnt_month) FILTER (month = '07') AS m07,
       avg(item_cnt_month) FILTER (month = '08') AS m08,
       avg(item_cnt_month) FILTER (month = '09') AS m09,
       avg(item_cnt_month) FILTER (month = '10') AS m10,
       avg(item_cnt_month) FILTER (month = '11') AS m11,
       avg(item_cnt_month) FILTER (month = '12') AS m12
FROM booked_months JOIN shop_attributes USING (shop_id) JOIN known_items USING (item_id)
GROUP BY ALL
