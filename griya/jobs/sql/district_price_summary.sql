SELECT Kecamatan, count(*) AS houses, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       median(price::DOUBLE) AS median_price, median(price / nullif(LT + LB, 0)) AS median_unit_price,
       count(*) FILTER (Kondisi = 'Furnished') / count(*) AS furnished_share, avg(komplek) AS estate_share
FROM build_bi_mart
GROUP BY Kecamatan
