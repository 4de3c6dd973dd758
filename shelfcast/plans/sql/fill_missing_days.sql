WITH calendar AS (
    SELECT shop_id, item_id,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM kept_sales
    GROUP BY shop_id, item_id
), prices AS (
    SELECT shop_id, item_id, sale_date, max(item_price) AS carried
    FROM kept_sales
    WHERE item_price IS NOT NULL
    GROUP BY ALL
)
SELECT shop_id, item_id, sale_date, coalesce(item_cnt_day, 0) AS item_cnt_day,
       coalesce(item_price, carried) AS item_price, item_cnt_day IS NULL AS is_filled
FROM calendar
ASOF LEFT JOIN prices USING (shop_id, item_id, sale_date)
LEFT JOIN kept_sales USING (shop_id, item_id, sale_date)
