SELECT * FROM request_averages
