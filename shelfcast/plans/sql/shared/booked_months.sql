-- One row per block number, calendar month, shop and item.
SELECT date_block_num, year, month, year_month, shop_id, item_id,
       sum(item_cnt_day) AS item_cnt_month, avg(item_price) AS avg_price,
       avg(item_price) * sum(item_cnt_day) AS sales_month
FROM kept_sales
GROUP BY ALL
