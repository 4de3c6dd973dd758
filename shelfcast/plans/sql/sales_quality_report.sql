WITH counts AS (
    SELECT count(*) FILTER (day IS NULL) AS bad_date,
           count(*) FILTER (day NOT BETWEEN '2013-01-01' AND '2015-10-31') AS outside_history,
           count(*) FILTER (date_diff('month', DATE '2013-01-01', day) <> date_block_num)
               AS block_mismatch,
           count(*) FILTER (d.shop_id IS NULL OR d.item_id IS NULL) AS missing_id,
           count(d.shop_id) - count(s.shop_id) AS unknown_shop,
           count(d.item_id) - count(p.item_id) AS unknown_item,
           count(*) FILTER (isfinite(item_cnt_day) IS NOT TRUE) AS missing_units,
           count(*) FILTER (isfinite(item_cnt_day) AND item_cnt_day >= 500) AS outlier,
           count(*) FILTER (isfinite(item_cnt_day) AND item_cnt_day < 0) AS "return",
           count(*) FILTER (isfinite(item_price) IS NOT TRUE) AS missing_price,
           count(*) FILTER (isfinite(item_price) AND item_price <= 0) AS nonpositive_price,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sales)) AS repeated_row
    FROM dated_sales d
    LEFT JOIN shops s ON d.shop_id = s.shop_id
    LEFT JOIN products p ON d.item_id = p.item_id
)
SELECT check_name, n_rows, n_rows / (SELECT nullif(count(*), 0) FROM daily_sales) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)
