WITH measures(column_name, measure) AS (
    VALUES ('luas_bangunan', 'ks'), ('luas_tanah', 'ks'), ('daya_listrik', 'ks'), ('price', 'ks'), ('prediction', 'ks'),
           ('kondisi_perabotan', 'total_variation'), ('kecamatan', 'total_variation')
), cells AS (
    SELECT cohort, column_name, IF(column_name = 'kecamatan', kecamatan, NULL) AS text,
           (MAP {'luas_bangunan': luas_bangunan, 'luas_tanah': luas_tanah, 'daya_listrik': daya_listrik, 'price': price,
                 'prediction': prediction, 'kondisi_perabotan': kondisi_perabotan})[column_name] AS number
    FROM scored_cohorts, measures
), gaps AS (
    SELECT column_name, number, count(*) FILTER (cohort = 'ref') AS ref, count(*) FILTER (cohort = 'curr') AS curr,
           ref / nullif(sum(ref) OVER whole, 0) - curr / nullif(sum(curr) OVER whole, 0) AS gap
    FROM cells
    WHERE text IS NOT NULL OR isfinite(number)
    GROUP BY column_name, text, number
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, measure, coalesce(sum(ref), 0)::BIGINT AS n_ref, coalesce(sum(curr), 0)::BIGINT AS n_curr,
       IF(measure = 'ks', max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM measures
LEFT JOIN (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY number) AS gap_so_far FROM gaps)
    USING (column_name)
GROUP BY column_name, measure
