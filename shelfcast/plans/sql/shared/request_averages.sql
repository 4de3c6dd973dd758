SELECT id, shop_id, item_id,
       CASE WHEN i.november IS NOT NULL THEN 'item_november' WHEN i.overall IS NOT NULL THEN 'item'
            WHEN s.november IS NOT NULL THEN 'shop_november' WHEN s.overall IS NOT NULL THEN 'shop'
            ELSE 'none' END AS source,
       coalesce(i.november, i.overall, s.november, s.overall) AS estimate
FROM forecast_requests
LEFT JOIN (SELECT item_id, avg(item_cnt_month) FILTER (month = '11') AS november,
                  avg(item_cnt_month) AS overall
           FROM booked_months WHERE year_month < '201511' GROUP BY item_id) i USING (item_id)
LEFT JOIN (SELECT shop_id, avg(item_cnt_month) FILTER (month = '11') AS november,
                  avg(item_cnt_month) AS overall
           FROM booked_months WHERE year_month < '201511' GROUP BY shop_id) s USING (shop_id)
