WITH item_months AS (
    SELECT item_id, month_start, year_month, sum(item_cnt_day) AS q,
           sum(item_price * item_cnt_day) / sum(item_cnt_day) AS p
    FROM kept_sales
    WHERE item_cnt_day > 0 AND item_price > 0
    GROUP BY ALL
)
SELECT b.year_month, count(*) AS n_items, sum(b.p * a.q) / sum(a.p * a.q) AS price_ratio,
       sum(b.q) / sum(a.q) AS units_ratio
FROM item_months a
JOIN item_months b ON a.item_id = b.item_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY b.year_month
