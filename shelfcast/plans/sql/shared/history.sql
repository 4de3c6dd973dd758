SELECT * FROM kept_sales WHERE year_month BETWEEN '201301' AND '201510'
