WITH cuts AS (
    SELECT cohort, list(error ORDER BY error)[ceil(count(*) / 20)::BIGINT] AS low,
           list(error ORDER BY error DESC)[ceil(count(*) / 20)::BIGINT] AS high
    FROM usable_scores
    GROUP BY cohort
)
SELECT cohort, CASE WHEN error <= low THEN 'under' WHEN error >= high THEN 'over' ELSE 'majority' END AS band,
       count(*) AS n, avg(error) AS mean_error, avg(price) AS mean_price, avg(luas_bangunan) AS mean_building,
       avg(luas_tanah) AS mean_land, avg(daya_listrik) FILTER (isfinite(daya_listrik)) AS mean_power,
       count(*) FILTER (kondisi_perabotan = 2) / count(*) AS furnished_share
FROM usable_scores JOIN cuts USING (cohort)
GROUP BY cohort, band
