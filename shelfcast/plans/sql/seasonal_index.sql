SELECT *, CASE WHEN sum(units) OVER category > 0 THEN 12 * units / sum(units) OVER category END
              AS seasonal_index
FROM (SELECT major_category, printf('%02d', m) AS month,
             sum(if(month(sale_date) = m, item_cnt_day, 0)) AS units
      FROM kept_sales JOIN known_items USING (item_id), range(1, 13) t(m)
      WHERE year IN (2013, 2014)
      GROUP BY major_category, m)
WINDOW category AS (PARTITION BY major_category)
