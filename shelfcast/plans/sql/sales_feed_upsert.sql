-- NaN is found by its text, because DuckDB answers isnan from Parquet statistics that omit it.
SELECT * REPLACE (if(item_price::VARCHAR = 'nan', NULL, item_price) AS item_price,
                  if(item_cnt_day::VARCHAR = 'nan', NULL, item_cnt_day) AS item_cnt_day)
FROM feed_records
