-- Each step tries every value of every feature in every node, and moves the examples one level down.
WITH RECURSIVE examples AS (
    SELECT sum(item_cnt_day) AS y,
           [round(avg(item_price), 6), item_id, month::INT, shop_id]::DOUBLE[] AS x
    FROM history GROUP BY year, month, shop_id, item_id HAVING count(item_price) > 0
), placed(node_no, y, x, parent_place, parent_threshold) AS (
    SELECT 1, y, x, NULL::BIGINT, NULL::DOUBLE FROM examples
    UNION ALL
    SELECT 2 * node_no + (x[place] > threshold)::INT, y, x, place, threshold
    FROM placed JOIN (
        SELECT node_no, place, threshold, (s * n_all - s_all * n) ** 2 / (n * (n_all - n) * n_all) AS gain
        FROM (SELECT node_no, place, (x[place] + lead(x[place]) OVER lower) / 2 AS threshold,
                     sum(count(*)) OVER lower::DOUBLE AS n, sum(sum(y)) OVER lower AS s,
                     sum(count(*)) OVER whole::DOUBLE AS n_all, sum(sum(y)) OVER whole AS s_all
              FROM placed, range(1, 5) t(place)
              GROUP BY node_no, place, x[place]
              WINDOW whole AS (PARTITION BY node_no, place), lower AS (whole ORDER BY x[place]))
        WHERE n < n_all AND gain > 0
        QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY gain DESC, place, threshold) = 1
    ) USING (node_no)
    WHERE node_no < 8
)
SELECT node_no, feature, threshold, count(*) AS n_examples, avg(y) AS mean_units
FROM placed LEFT JOIN (
    SELECT DISTINCT node_no // 2 AS node_no, parent_threshold AS threshold,
           ['avg_price', 'item_id', 'month', 'shop_id'][parent_place] AS feature
    FROM placed
) USING (node_no)
GROUP BY ALL
