SELECT loc_name, sale_date + days_later::INT AS last_day, count(*) AS n_rows,
       sum(item_cnt_day) AS units
FROM kept_sales JOIN shop_words USING (shop_id), range(7) t(days_later)
GROUP BY ALL
