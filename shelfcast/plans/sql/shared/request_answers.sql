SELECT id, shop_id, item_id, coalesce(forecast, estimate) AS item_cnt_month,
       CASE WHEN forecast IS NULL THEN source ELSE 'trend' END AS source
FROM request_averages LEFT JOIN series_fits USING (shop_id, item_id)
