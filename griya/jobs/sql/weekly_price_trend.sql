WITH dated AS (
    SELECT kecamatan, week_start, unit_price
    FROM city_houses JOIN crawl_dates USING (batch_id)
    WHERE unit_price IS NOT NULL
), weeks AS (
    SELECT kecamatan, week_start, count(*) AS houses, median(unit_price) AS median_unit_price FROM dated GROUP BY ALL
)
SELECT *,
       (SELECT p.median_unit_price FROM weeks p
        WHERE p.kecamatan = w.kecamatan AND p.week_start = w.week_start - 7) AS previous_median,
       (SELECT median(d.unit_price) FROM dated d
        WHERE d.kecamatan = w.kecamatan AND d.week_start BETWEEN w.week_start - 21 AND w.week_start) AS median_4_weeks
FROM weeks w
