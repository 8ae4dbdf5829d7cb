SELECT kota, kecamatan, furnishing, count(*) AS houses,
       (quantile_disc(unit_price, 0.5) - quantile_disc(-unit_price, 0.5)) / 2 AS median_unit_price
FROM city_houses
WHERE furnishing IS NOT NULL
GROUP BY ALL
