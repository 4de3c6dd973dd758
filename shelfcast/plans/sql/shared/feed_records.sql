-- The latest version of each feed record.
SELECT * FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC) = 1
