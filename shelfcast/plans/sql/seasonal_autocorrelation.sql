WITH series AS (
    SELECT item_id, t,
           sum(if(date_diff('month', DATE '2013-01-01', month_start) = t, item_cnt_day, 0)) AS y
    FROM history, range(34) months(t)
    GROUP BY item_id, t
), centred AS (
    SELECT item_id, t, y - avg(y) OVER (PARTITION BY item_id) AS d FROM series
)
SELECT a.item_id, k::INT AS lag_months, sum(a.d * b.d) / nullif(sum(a.d * a.d), 0) AS autocorrelation
FROM (SELECT * FROM centred, range(1, 13) lags(k)) a
LEFT JOIN centred b ON a.item_id = b.item_id AND b.t = a.t + k
GROUP BY a.item_id, k
