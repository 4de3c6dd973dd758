SELECT shop_id, item_id, month_start, x AS time_index, y AS actual,
       intercept + slope * x AS linear_fit,
       linear_fit + curvature * ((x - (n - 1) / 2) ** 2 - mean_square) AS quadratic_fit
FROM dense_months JOIN series_fits USING (shop_id, item_id)
