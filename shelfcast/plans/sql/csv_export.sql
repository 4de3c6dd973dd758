-- CSV does not tell an empty text from a missing one.
SELECT * REPLACE (nullif(sale_date, '') AS sale_date) FROM daily_sales
