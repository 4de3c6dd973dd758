SELECT * FROM request_trends
