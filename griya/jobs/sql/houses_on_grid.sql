SELECT feature, grid_value, kecamatan,
       IF(feature = 'kondisi_perabotan', grid_value, kondisi_perabotan) AS kondisi_perabotan,
       IF(feature = 'luas_bangunan', grid_value, luas_bangunan) AS luas_bangunan,
       IF(feature = 'luas_tanah', grid_value, luas_tanah) AS luas_tanah,
       IF(feature = 'daya_listrik', grid_value, daya_listrik) AS daya_listrik
FROM feature_grid JOIN scored_cohorts ON cohort = 'ref'
