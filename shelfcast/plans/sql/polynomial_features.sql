SELECT shop_id, item_id, x AS time_index, 1::DOUBLE AS x0, x::DOUBLE AS x1, (x * x)::DOUBLE AS x2,
       y AS item_cnt_month
FROM dense_months
