SELECT shop_id, item_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) AS n_rows, count(DISTINCT sale_date) AS n_days
FROM kept_sales
GROUP BY ALL
