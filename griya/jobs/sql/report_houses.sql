SELECT 'curr' AS cohort, * FROM build_feature_table
UNION ALL
SELECT cohort, price, kecamatan, kondisi_perabotan, luas_bangunan, luas_tanah, daya_listrik
FROM scored_cohorts
WHERE cohort = 'ref'
