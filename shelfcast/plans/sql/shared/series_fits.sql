-- The least-squares line and parabola of each gap-filled series. The squared distance from the
-- middle month is uncorrelated with x, so its coefficient is a simple regression of its own.
SELECT *, intercept + slope * n AS linear,
       CASE WHEN n = 2 THEN linear + slope
            ELSE linear + curvature * (((n + 1) / 2) ** 2 - mean_square) END AS quadratic,
       (linear + quadratic) / 2 AS blend, greatest(blend, 0) AS forecast
FROM (SELECT shop_id, item_id, count(*)::INT AS n, avg(square) AS mean_square,
             CASE WHEN n > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
             CASE WHEN n > 1 THEN regr_intercept(y, x) ELSE sum(y) END AS intercept,
             CASE WHEN n > 2 THEN regr_slope(y, square) ELSE 0 END AS curvature
      FROM (SELECT *, (x - avg(x) OVER (PARTITION BY shop_id, item_id)) ** 2 AS square
            FROM dense_months)
      GROUP BY shop_id, item_id)
