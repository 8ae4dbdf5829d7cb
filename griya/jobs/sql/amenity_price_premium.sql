WITH ratios AS (
    SELECT row_seq, unit_price / median(unit_price) OVER (PARTITION BY kecamatan) AS ratio
    FROM city_houses
    WHERE unit_price > 0
)
SELECT amenity, count(*) AS houses, count(*) / (SELECT count(*) FROM ratios) AS share, median(ratio) AS median_ratio
FROM ratios JOIN ad_amenities USING (row_seq)
GROUP BY amenity
