SELECT * FROM request_years
