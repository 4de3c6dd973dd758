SELECT shop_id, item_id, n AS n_months, linear AS linear_forecast, quadratic AS quadratic_forecast,
       blend, forecast AS item_cnt_month
FROM series_fits
