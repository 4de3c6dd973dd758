-- January to October 2015 of each request.
SELECT id, shop_id || '_' || item_id AS shop_item, year IS NOT NULL AS is_seen,
       coalesce(p01, 0) AS p01,
       coalesce(p02, 0) AS p02,
       coalesce(p03, 0) AS p03,
       coalesce(p04, 0) AS p04,
       coalesce(p05, 0) AS p05,
       coalesce(p06, 0) AS p06,
       coalesce(p07, 0) AS p07,
       coalesce(p08, 0) AS p08,
       coalesce(p09, 0) AS p09,
       coalesce(p10, 0) AS p10
FROM forecast_requests
LEFT JOIN (SELECT * FROM series_years WHERE year = 2015) USING (shop_id, item_id)
