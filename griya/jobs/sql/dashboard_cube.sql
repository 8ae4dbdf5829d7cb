SELECT grouping(Kecamatan, Kondisi, komplek, KT)::INTEGER AS rolled_up, Kecamatan, Kondisi, komplek, KT,
       count(*) AS houses, sum(price)::BIGINT AS price_sum, sum(LT)::BIGINT AS land_sum,
       sum(LB)::BIGINT AS building_sum, avg(price) AS mean_price
FROM build_bi_mart
GROUP BY CUBE (Kecamatan, Kondisi, komplek, KT)
HAVING count(*) > 0
