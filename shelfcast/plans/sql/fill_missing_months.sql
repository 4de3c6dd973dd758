SELECT shop_id, item_id, month_start, x AS time_index, y AS item_cnt_month, is_filled
FROM dense_months
