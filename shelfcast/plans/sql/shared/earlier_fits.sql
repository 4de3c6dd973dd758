-- The forecasts of each series for each target from November 2014 to November 2015.
SELECT *, intercept + slope * n AS linear,
       CASE WHEN n = 2 THEN linear + slope
            ELSE linear + curvature * (((n + 1) / 2) ** 2 - mean_square) END AS quadratic,
       (linear + quadratic) / 2 AS blend, coalesce(item_cnt_month, 0) AS actual
FROM (SELECT shop_id, item_id, strftime(target, '%Y%m') AS year_month, count(*)::INT AS n,
             arg_max(y, x) AS last_month, avg(square) AS mean_square,
             CASE WHEN n > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
             CASE WHEN n > 1 THEN regr_intercept(y, x) ELSE sum(y) END AS intercept,
             CASE WHEN n > 2 THEN regr_slope(y, square) ELSE 0 END AS curvature
      FROM (SELECT *, (x - avg(x) OVER (PARTITION BY shop_id, item_id, target)) ** 2 AS square
            FROM dense_months
            JOIN generate_series(DATE '2014-11-01', DATE '2015-11-01', INTERVAL 1 MONTH) t(target)
              ON month_start < target)
      GROUP BY shop_id, item_id, target)
LEFT JOIN pair_months USING (shop_id, item_id, year_month)
