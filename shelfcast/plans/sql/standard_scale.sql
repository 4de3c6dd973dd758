WITH examples AS (
    SELECT shop_id, item_id, y, m,
           sum(if(year = y AND month(sale_date) = m, item_cnt_day, 0)) AS units
    FROM history, range(2013, 2015) years(y), range(1, 12) months(m)
    WHERE item_cnt_day < 300
    GROUP BY shop_id, item_id, y, m
), scaled AS (
    SELECT *, (units - avg(units) OVER w) / coalesce(nullif(stddev_pop(units) OVER w, 0), 1) AS z
    FROM examples
    WINDOW w AS (PARTITION BY m)
)
SELECT shop_id, item_id, y::INT AS year,
       max(z) FILTER (m = 1) AS z01,
       max(z) FILTER (m = 2) AS z02,
       max(z) FILTER (m = 3) AS z03,
       max(z) FILTER (m = 4) AS z04,
       max(z) FILTER (m = 5) AS z05,
       max(z) FILTER (m = 6) AS z06,
       max(z) FILTER (m = 7) AS z07,
       max(z) FILTER (m = 8) AS z08,
       max(z) FILTER (m = 9) AS z09,
       max(z) FILTER (m = 10) AS z10,
       max(z) FILTER (m = 11) AS z11,
       max(units) FILTER (m = 11) AS restored_label
FROM scaled
GROUP BY shop_id, item_id, y
