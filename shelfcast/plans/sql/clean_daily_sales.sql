SELECT sale_date, date_block_num, year, month, year_month,
       shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id,
       item_price, item_cnt_day, item_price * item_cnt_day AS sales_day
FROM kept_sales
