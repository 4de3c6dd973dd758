SELECT loc_name, year_month, sum(item_cnt_month) AS units, sum(sales_month) AS revenue
FROM booked_months JOIN shop_words USING (shop_id)
GROUP BY ALL
