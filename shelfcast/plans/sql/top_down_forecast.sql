WITH months AS (
    SELECT shop_id, item_id, month_start, item_cnt_month AS units,
           unnest(['chain', 'location', 'category', 'item']) AS level,
           unnest(['', coalesce('=' || loc_name, ''), item_category_id::VARCHAR, item_id::VARCHAR]) AS member_of
    FROM pair_months JOIN shop_words USING (shop_id) JOIN known_items USING (item_id)
), earlier AS (
    SELECT *, date_diff('month', month_start, target) AS age
    FROM months JOIN (VALUES (DATE '2015-10-01'), (DATE '2015-11-01')) t(target) ON month_start < target
), series AS (
    SELECT level, member_of, target, n, n - age AS x, (x - (n - 1) / 2) ** 2 AS square, coalesce(y, 0) AS y
    FROM (SELECT level, member_of, target, max(age) AS n, unnest(range(1, max(age) + 1)) AS age
          FROM earlier GROUP BY level, member_of, target)
    LEFT JOIN (SELECT level, member_of, target, age, sum(units) AS y FROM earlier GROUP BY ALL)
        USING (level, member_of, target, age)
), totals AS (
    SELECT level, member_of, target,
           if(n > 1, regr_intercept(y, x) + n * regr_slope(y, x), sum(y)) AS linear,
           linear + CASE n WHEN 1 THEN 0 WHEN 2 THEN regr_slope(y, x)
                           ELSE regr_slope(y, square) * (((n + 1) / 2) ** 2 - avg(square)) END AS quadratic
    FROM series GROUP BY level, member_of, target, n
), parts AS (
    SELECT level, target, shop_id, item_id,
           greatest((linear + quadratic) / 2, 0)
               * if(sum(weight) OVER own > 0, weight / sum(weight) OVER own, 1 / count(*) OVER own) AS part
    FROM (SELECT level, member_of, target, shop_id, item_id, greatest(sum(if(age <= 12, units, 0)), 0) AS weight
          FROM earlier GROUP BY ALL)
    JOIN totals USING (level, member_of, target)
    WINDOW own AS (PARTITION BY level, member_of, target)
)
SELECT level, id, coalesce(november.part, 0) AS item_cnt_month,
       sqrt(avg((coalesce(october.part, 0) - coalesce(units, 0)) ** 2) OVER (PARTITION BY level)) AS october_rmse
FROM (SELECT *, unnest(['chain', 'location', 'category', 'item']) AS level FROM forecast_requests)
LEFT JOIN (FROM parts WHERE target = '2015-11-01') november USING (level, shop_id, item_id)
LEFT JOIN (FROM parts WHERE target = '2015-10-01') october USING (level, shop_id, item_id)
LEFT JOIN (FROM months WHERE month_start = '2015-10-01') USING (level, shop_id, item_id)
