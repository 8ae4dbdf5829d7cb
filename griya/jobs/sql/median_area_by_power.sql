SELECT row_seq, daya_listrik, luas_bangunan, coalesce(median_area, luas_bangunan) AS median_area
FROM city_houses LEFT JOIN power_class_medians USING (daya_listrik)
