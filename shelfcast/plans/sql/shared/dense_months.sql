-- Every month of every series through October 2015, as x = 0..n-1 and units y.
SELECT shop_id, item_id, month_start, date_diff('month', first_month, month_start)::INT AS x,
       coalesce(item_cnt_month, 0) AS y, item_cnt_month IS NULL AS is_filled
FROM (SELECT shop_id, item_id, first_month,
             unnest(generate_series(first_month, DATE '2015-10-01', INTERVAL 1 MONTH))::DATE
                 AS month_start
      FROM (SELECT shop_id, item_id, min(month_start) AS first_month FROM pair_months GROUP BY ALL))
LEFT JOIN pair_months USING (shop_id, item_id, month_start)
