SELECT DISTINCT year_month FROM kept_sales ORDER BY year_month
