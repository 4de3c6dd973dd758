WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS day,
           CASE WHEN isfinite(item_price) THEN item_price END AS price,
           CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END AS units
    FROM sales_feed
), carried AS (
    SELECT *,
           if(shop_id IS NULL, day,
              last_value(day IGNORE NULLS) OVER (PARTITION BY shop_id ORDER BY sent_at, record_id)) AS last_day,
           if(shop_id IS NULL OR item_id IS NULL, price,
              last_value(price IGNORE NULLS) OVER (PARTITION BY shop_id, item_id ORDER BY sent_at, record_id))
               AS last_price
    FROM typed
)
SELECT record_id, sent_at, last_day AS sale_date, date_block_num, shop_id, item_id,
       last_price AS item_price, coalesce(units, 0) AS item_cnt_day,
       (day IS NULL AND last_day IS NOT NULL)::INT + (price IS NULL AND last_price IS NOT NULL)::INT
           + (units IS NULL)::INT AS n_filled
FROM carried
