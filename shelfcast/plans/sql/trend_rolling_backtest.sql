SELECT year_month AS target_month, method, count(*) AS n_series,
       sqrt(avg((greatest(forecast, 0) - actual) ** 2)) AS rmse
FROM (UNPIVOT (FROM earlier_fits) ON linear, quadratic, blend, last_month
      INTO NAME method VALUE forecast)
WHERE year_month < '201511'
GROUP BY year_month, method
