WITH nearest AS (
    SELECT h.row_seq, first(c.daya_listrik ORDER BY abs(c.median_area - h.luas_bangunan), c.daya_listrik) AS power
    FROM city_houses h JOIN power_classes c USING (kota)
    WHERE h.daya_listrik IS NULL AND h.luas_bangunan IS NOT NULL AND c.median_area IS NOT NULL
    GROUP BY ALL
)
SELECT row_seq, coalesce(daya_listrik, power) AS daya_listrik, power IS NOT NULL AS imputed
FROM city_houses LEFT JOIN nearest USING (row_seq)
