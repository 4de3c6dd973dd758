SELECT *, CASE WHEN volume_rank <= 9 THEN 1 WHEN volume_rank <= 28 THEN 2
               WHEN volume_rank <= 48 THEN 3 WHEN volume_rank <= 58 THEN 4 ELSE 5 END AS shop_group
FROM (SELECT *, (row_number() OVER (ORDER BY units DESC, shop_id))::INT AS volume_rank
      FROM (SELECT shop_id, coalesce(sum(item_cnt_day), 0) AS units
            FROM shops LEFT JOIN kept_sales USING (shop_id) GROUP BY shop_id))
