SELECT loc_name, major_category, year_month, units, trend, seasonal,
       units - seasonal AS adjusted, units - seasonal - trend AS residual
FROM (SELECT *, deviation - sum(deviation) FILTER (t < 12) OVER (PARTITION BY loc_name, major_category) / 12
                    AS seasonal
      FROM (SELECT *, avg(units - trend) OVER (PARTITION BY loc_name, major_category, t % 12) AS deviation
            FROM (SELECT *, (sum(units) OVER (segment ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                             + (lag(units, 6) OVER segment + lead(units, 6) OVER segment) / 2) / 12 AS trend
                  FROM (SELECT loc_name, major_category, t,
                               printf('%d%02d', 2013 + t // 12, t % 12 + 1) AS year_month,
                               sum(if(datediff('month', DATE '2013-01-01', sale_date) = t, item_cnt_day, 0)) AS units
                        FROM history JOIN shop_words USING (shop_id) JOIN known_items USING (item_id), range(34) m(t)
                        GROUP BY loc_name, major_category, t)
                  WINDOW segment AS (PARTITION BY loc_name, major_category ORDER BY t))))
