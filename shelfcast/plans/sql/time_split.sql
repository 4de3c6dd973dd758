SELECT year_month, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month,
       (dense_rank() OVER (ORDER BY year_month))::INT AS period_no,
       year_month = max(year_month) OVER () AS is_test
FROM history
GROUP BY year_month, shop_id, item_id
