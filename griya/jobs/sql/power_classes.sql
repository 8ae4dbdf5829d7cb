SELECT kota, daya_listrik, count(*) AS houses,
       (quantile_disc(luas_bangunan::DOUBLE, 0.5) - quantile_disc(-luas_bangunan::DOUBLE, 0.5)) / 2 AS median_area
FROM city_houses
WHERE daya_listrik IS NOT NULL
GROUP BY ALL
