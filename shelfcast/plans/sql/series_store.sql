SELECT shop_id, item_id, sale_date, item_price, item_cnt_day
FROM kept_sales SEMI JOIN forecast_requests USING (shop_id, item_id)
