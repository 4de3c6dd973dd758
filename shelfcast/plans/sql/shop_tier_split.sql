SELECT year_month, shop_id, item_id, item_cnt_month,
       -- The shop ids of the five volume tiers.
       CASE WHEN shop_id IN (6, 12, 25, 27, 28, 31, 42, 54, 57) THEN 1
            WHEN shop_id IN (7, 15, 16, 18, 19, 21, 22, 24, 26, 29, 35, 38, 43, 46, 47, 50, 53,
                             56, 58) THEN 2
            WHEN shop_id IN (2, 3, 4, 5, 9, 10, 14, 17, 30, 37, 39, 41, 44, 45, 48, 49, 51, 52,
                             55, 59) THEN 3
            WHEN shop_id IN (0, 1, 8, 13, 20, 23, 32, 33, 34, 40) THEN 4
            WHEN shop_id IN (11, 36) THEN 5 END AS shop_group
FROM pair_months
