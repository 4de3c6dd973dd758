-- One row per calendar month, shop and item.
SELECT month_start, year, month, year_month, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month
FROM kept_sales
GROUP BY ALL
