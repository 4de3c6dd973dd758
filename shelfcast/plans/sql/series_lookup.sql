SELECT id, shop_id, item_id, month_start, item_cnt_month
FROM forecast_requests JOIN pair_months USING (shop_id, item_id)
