SELECT id, shop_id, item_id, coalesce(forecast, 0) AS item_cnt_month
FROM forecast_requests LEFT JOIN series_fits USING (shop_id, item_id)
