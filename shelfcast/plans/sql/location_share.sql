SELECT loc_name, sum(item_cnt_day) AS units,
       sum(item_cnt_day) / nullif(sum(sum(item_cnt_day)) OVER (), 0) AS share,
       count(DISTINCT year_month) AS active_months
FROM kept_sales JOIN shop_words USING (shop_id)
GROUP BY loc_name
