SELECT shop_id || '_' || item_id AS shop_item,
       sum(if(year_month = '201301', item_cnt_day, 0)) AS m201301,
       sum(if(year_month = '201302', item_cnt_day, 0)) AS m201302,
       sum(if(year_month = '201303', item_cnt_day, 0)) AS m201303,
       sum(if(year_month = '201304', item_cnt_day, 0)) AS m201304,
       sum(if(year_month = '201305', item_cnt_day, 0)) AS m201305,
       sum(if(year_month = '201306', item_cnt_day, 0)) AS m201306,
       sum(if(year_month = '201307', item_cnt_day, 0)) AS m201307,
       sum(if(year_month = '201308', item_cnt_day, 0)) AS m201308,
       sum(if(year_month = '201309', item_cnt_day, 0)) AS m201309,
       sum(if(year_month = '201310', item_cnt_day, 0)) AS m201310,
       sum(if(year_month = '201311', item_cnt_day, 0)) AS m201311,
       sum(if(year_month = '201312', item_cnt_day, 0)) AS m201312,
       sum(if(year_month = '201401', item_cnt_day, 0)) AS m201401,
       sum(if(year_month = '201402', item_cnt_day, 0)) AS m201402,
       sum(if(year_month = '201403', item_cnt_day, 0)) AS m201403,
       sum(if(year_month = '201404', item_cnt_day, 0)) AS m201404,
       sum(if(year_month = '201405', item_cnt_day, 0)) AS m201405,
       sum(if(year_month = '201406', item_cnt_day, 0)) AS m201406,
       sum(if(year_month = '201407', item_cnt_day, 0)) AS m201407,
       sum(if(year_month = '201408', item_cnt_day, 0)) AS m201408,
       sum(if(year_month = '201409', item_cnt_day, 0)) AS m201409,
       sum(if(year_month = '201410', item_cnt_day, 0)) AS m201410,
       sum(if(year_month = '201411', item_cnt_day, 0)) AS m201411,
       sum(if(year_month = '201412', item_cnt_day, 0)) AS m201412,
       sum(if(year_month = '201501', item_cnt_day, 0)) AS m201501,
       sum(if(year_month = '201502', item_cnt_day, 0)) AS m201502,
       sum(if(year_month = '201503', item_cnt_day, 0)) AS m201503,
       sum(if(year_month = '201504', item_cnt_day, 0)) AS m201504,
       sum(if(year_month = '201505', item_cnt_day, 0)) AS m201505,
       sum(if(year_month = '201506', item_cnt_day, 0)) AS m201506,
       sum(if(year_month = '201507', item_cnt_day, 0)) AS m201507,
       sum(if(year_month = '201508', item_cnt_day, 0)) AS m201508,
       sum(if(year_month = '201509', item_cnt_day, 0)) AS m201509,
       sum(if(year_month = '201510', item_cnt_day, 0)) AS m201510
FROM history
GROUP BY shop_id, item_id
