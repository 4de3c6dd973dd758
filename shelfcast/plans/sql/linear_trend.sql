SELECT shop_id, item_id, n AS n_months, slope, intercept, linear AS forecast FROM series_fits
