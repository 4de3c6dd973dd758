SELECT term, year_month, count(DISTINCT shop_id) AS n_shops,
       sum(item_cnt_month) AS units, sum(sales_month) AS revenue
FROM booked_months JOIN shop_term_counts USING (shop_id)
WHERE term_count > 0
GROUP BY ALL
