SELECT shop_id, year_month, count(*) AS n_records, sum(item_cnt_day) AS units
FROM kept_feed
GROUP BY ALL
