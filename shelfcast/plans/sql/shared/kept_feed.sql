-- The feed records that count, in the columns of the daily rows that count.
SELECT day AS sale_date, date_trunc('month', day)::DATE AS month_start,
       year(day)::INT AS year, strftime(day, '%m') AS month, strftime(day, '%Y%m') AS year_month,
       date_block_num, shop_id, item_id,
       CASE WHEN isfinite(item_price) THEN item_price END AS item_price, item_cnt_day
FROM (SELECT *, try_strptime(sale_date, '%d.%m.%Y')::DATE AS day
      FROM feed_records
      WHERE regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}'))
WHERE day IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
  AND isfinite(item_cnt_day) AND item_cnt_day < 500
