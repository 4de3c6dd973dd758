WITH monthly AS (
    SELECT shop_id, item_id, date_diff('month', month_start, DATE '2015-11-01') AS months_before,
           sum(item_cnt_day) AS units
    FROM (SELECT * FROM kept_sales UNION ALL SELECT * FROM kept_feed)
    WHERE year_month < '201511'
    GROUP BY ALL
), dense AS (
    SELECT shop_id, item_id, n, n - months_before AS x, (x - (n - 1) / 2) ** 2 AS square,
           coalesce(units, 0) AS y
    FROM (SELECT *, unnest(generate_series(1, n)) AS months_before
          FROM (SELECT shop_id, item_id, max(months_before) AS n FROM monthly GROUP BY ALL))
    LEFT JOIN monthly USING (shop_id, item_id, months_before)
), refitted AS (
    SELECT shop_id, item_id,
           CASE n WHEN 1 THEN sum(y)
                  WHEN 2 THEN regr_intercept(y, x) + regr_slope(y, x) * 2.5
                  ELSE regr_intercept(y, x) + regr_slope(y, x) * n
                       + regr_slope(y, square) * (((n + 1) / 2) ** 2 - avg(square)) / 2 END AS blend
    FROM dense
    GROUP BY shop_id, item_id, n
)
SELECT id, shop_id, item_id, r.item_cnt_month AS old_forecast,
       greatest(coalesce(blend, 0), 0) AS item_cnt_month,
       EXISTS (FROM kept_feed f
               WHERE f.shop_id = r.shop_id AND f.item_id = r.item_id AND f.year_month < '201511')
           AS is_touched
FROM request_trends r LEFT JOIN refitted USING (shop_id, item_id)
