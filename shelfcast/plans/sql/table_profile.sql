SELECT table_name, n_rows, count(*)::INT AS n_columns
FROM (SELECT 'daily_sales' AS table_name, count(*) AS n_rows FROM daily_sales
      UNION ALL SELECT 'shops', count(*) FROM shops
      UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'item_categories', count(*) FROM item_categories
      UNION ALL SELECT 'forecast_requests', count(*) FROM forecast_requests)
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
