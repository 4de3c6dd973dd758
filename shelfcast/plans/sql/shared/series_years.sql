-- January to November of each series in 2013, 2014 and 2015.
SELECT shop_id, item_id, y::INT AS year,
       sum(if(year_month = y || '01', item_cnt_day, 0)) AS p01,
       sum(if(year_month = y || '02', item_cnt_day, 0)) AS p02,
       sum(if(year_month = y || '03', item_cnt_day, 0)) AS p03,
       sum(if(year_month = y || '04', item_cnt_day, 0)) AS p04,
       sum(if(year_month = y || '05', item_cnt_day, 0)) AS p05,
       sum(if(year_month = y || '06', item_cnt_day, 0)) AS p06,
       sum(if(year_month = y || '07', item_cnt_day, 0)) AS p07,
       sum(if(year_month = y || '08', item_cnt_day, 0)) AS p08,
       sum(if(year_month = y || '09', item_cnt_day, 0)) AS p09,
       sum(if(year_month = y || '10', item_cnt_day, 0)) AS p10,
       sum(if(year_month = y || '11', item_cnt_day, 0)) AS p11
FROM history, range(2013, 2016) t(y)
GROUP BY shop_id, item_id, y
