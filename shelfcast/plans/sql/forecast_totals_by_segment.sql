SELECT loc_name, major_category, count(*) AS n_pairs, count(*) - count(n) AS n_cold,
       coalesce(sum(forecast), 0) AS forecast_units,
       coalesce(sum(october), 0) AS last_month_units,
       coalesce(sum(november), 0) AS last_november_units
FROM (SELECT DISTINCT shop_id, item_id FROM forecast_requests)
JOIN shop_words USING (shop_id)
JOIN known_items USING (item_id)
LEFT JOIN series_fits USING (shop_id, item_id)
LEFT JOIN (SELECT shop_id, item_id, sum(item_cnt_day) FILTER (year_month = '201510') AS october,
                  sum(item_cnt_day) FILTER (year_month = '201411') AS november
           FROM kept_sales GROUP BY ALL) USING (shop_id, item_id)
GROUP BY loc_name, major_category
