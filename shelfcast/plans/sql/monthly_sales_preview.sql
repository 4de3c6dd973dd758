SELECT (row_number() OVER (ORDER BY date_block_num, year_month, shop_id, item_id))::INT AS row_no, *
FROM (SELECT * REPLACE (shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id)
      FROM booked_months)
QUALIFY row_no <= 5
