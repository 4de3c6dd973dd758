SELECT date_block_num, year, month, year_month,
       shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id,
       sum(item_cnt_day) AS item_cnt_month, avg(item_price) AS avg_price,
       avg(item_price) * sum(item_cnt_day) AS sales_month,
       CASE WHEN bool_and(is_feed) THEN 'inserted' WHEN bool_or(is_feed) THEN 'updated'
            ELSE 'untouched' END AS merge_action
FROM (SELECT *, false AS is_feed FROM kept_sales UNION ALL SELECT *, true FROM kept_feed)
GROUP BY ALL
