SELECT id, row_number() OVER (ORDER BY id) + 1 AS line_no, least(item_cnt_month, 20) AS item_cnt_month
FROM request_trends
