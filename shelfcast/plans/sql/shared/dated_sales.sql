-- Every raw sales row, with its date parsed where it is a real d.m.yyyy date.
SELECT *,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS day
FROM daily_sales
