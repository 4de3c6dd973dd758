WITH thresholds(threshold) AS (VALUES (300), (500)),
fates AS (
    SELECT threshold, item_cnt_day,
           CASE WHEN isfinite(item_cnt_day) IS NOT TRUE THEN 'missing_units'
                WHEN item_cnt_day >= threshold THEN 'outlier'
                WHEN day IS NULL THEN 'bad_date'
                WHEN shop_id IS NULL OR item_id IS NULL THEN 'missing_id'
                WHEN shop_id NOT IN (SELECT shop_id FROM shops) THEN 'unknown_shop'
                WHEN item_id NOT IN (SELECT item_id FROM products) THEN 'unknown_item'
                WHEN item_id NOT IN (SELECT item_id FROM known_items) THEN 'unknown_category'
                ELSE 'kept' END AS fate
    FROM dated_sales, thresholds
)
SELECT threshold, fate, count(fates.fate) AS n_rows,
       coalesce(sum(item_cnt_day) FILTER (isfinite(item_cnt_day)), 0) AS units
FROM (SELECT threshold,
             unnest(['missing_units', 'outlier', 'bad_date', 'missing_id', 'unknown_shop',
                     'unknown_item', 'unknown_category', 'kept']) AS fate
      FROM thresholds)
LEFT JOIN fates USING (threshold, fate)
GROUP BY threshold, fate
