WITH houses AS (
    SELECT *, luas_tanah::DOUBLE + luas_bangunan AS area FROM usable_scores WHERE kecamatan IS NOT NULL AND area > 0
), rated AS (
    SELECT *, median(price / area) FILTER (cohort = 'ref') OVER (PARTITION BY kecamatan) AS own,
           coalesce(own, median(price / area) FILTER (cohort = 'ref') OVER ()) AS rate
    FROM houses
)
SELECT kecamatan, count(*) AS n, rate, own IS NOT NULL AS own_rate, avg(abs(error)) AS model_mae,
       avg(abs(rate * area - price)) AS baseline_mae
FROM rated
WHERE cohort = 'curr'
GROUP BY kecamatan, rate, own
