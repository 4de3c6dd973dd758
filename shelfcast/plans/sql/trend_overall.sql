SELECT year_month, sum(item_cnt_month) AS units, sum(sales_month) AS revenue
FROM booked_months
GROUP BY ALL
