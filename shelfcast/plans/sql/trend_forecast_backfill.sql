SELECT year_month AS target_month, id, coalesce(n, 0) AS n_months,
       greatest(coalesce(blend, 0), 0) AS item_cnt_month
FROM (SELECT *, unnest(['201509', '201510', '201511']) AS year_month FROM forecast_requests)
LEFT JOIN earlier_fits USING (shop_id, item_id, year_month)
