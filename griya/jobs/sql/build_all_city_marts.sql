-- reading freehold_houses as city_houses
SELECT DISTINCT kota, mart.* FROM mart_houses WHERE kept
