SELECT loc_name, major_category, count(*) AS n_series, sum(actual) AS actual_units,
       sum(greatest(blend, 0)) AS forecast_units,
       sqrt(avg((greatest(blend, 0) - actual) ** 2)) AS rmse
FROM earlier_fits JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
WHERE year_month = '201510'
GROUP BY loc_name, major_category
