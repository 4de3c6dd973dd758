SELECT shop_id, item_id, n AS n_months, forecast AS item_cnt_month FROM series_fits
