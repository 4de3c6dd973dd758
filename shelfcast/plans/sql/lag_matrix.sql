SELECT shop_id || '_' || item_id AS shop_item,
       sum(if(age = 0, item_cnt_day, 0)) AS label,
       sum(if(age = 1, item_cnt_day, 0)) AS lag_01,
       sum(if(age = 2, item_cnt_day, 0)) AS lag_02,
       sum(if(age = 3, item_cnt_day, 0)) AS lag_03,
       sum(if(age = 4, item_cnt_day, 0)) AS lag_04,
       sum(if(age = 5, item_cnt_day, 0)) AS lag_05,
       sum(if(age = 6, item_cnt_day, 0)) AS lag_06,
       sum(if(age = 7, item_cnt_day, 0)) AS lag_07,
       sum(if(age = 8, item_cnt_day, 0)) AS lag_08,
       sum(if(age = 9, item_cnt_day, 0)) AS lag_09,
       sum(if(age = 10, item_cnt_day, 0)) AS lag_10,
       sum(if(age = 11, item_cnt_day, 0)) AS lag_11,
       sum(if(age = 12, item_cnt_day, 0)) AS lag_12,
       sum(if(age = 13, item_cnt_day, 0)) AS lag_13,
       sum(if(age = 14, item_cnt_day, 0)) AS lag_14,
       sum(if(age = 15, item_cnt_day, 0)) AS lag_15,
       sum(if(age = 16, item_cnt_day, 0)) AS lag_16,
       sum(if(age = 17, item_cnt_day, 0)) AS lag_17,
       sum(if(age = 18, item_cnt_day, 0)) AS lag_18,
       sum(if(age = 19, item_cnt_day, 0)) AS lag_19,
       sum(if(age = 20, item_cnt_day, 0)) AS lag_20,
       sum(if(age = 21, item_cnt_day, 0)) AS lag_21,
       sum(if(age = 22, item_cnt_day, 0)) AS lag_22,
       sum(if(age = 23, item_cnt_day, 0)) AS lag_23,
       sum(if(age = 24, item_cnt_day, 0)) AS lag_24,
       sum(if(age = 25, item_cnt_day, 0)) AS lag_25,
       sum(if(age = 26, item_cnt_day, 0)) AS lag_26,
       sum(if(age = 27, item_cnt_day, 0)) AS lag_27,
       sum(if(age = 28, item_cnt_day, 0)) AS lag_28,
       sum(if(age = 29, item_cnt_day, 0)) AS lag_29,
       sum(if(age = 30, item_cnt_day, 0)) AS lag_30,
       sum(if(age = 31, item_cnt_day, 0)) AS lag_31,
       sum(if(age = 32, item_cnt_day, 0)) AS lag_32,
       sum(if(age = 33, item_cnt_day, 0)) AS lag_33
FROM (SELECT *, date_diff('month', month_start, DATE '2015-10-01') AS age FROM history)
WHERE item_cnt_day < 300
GROUP BY shop_id, item_id
