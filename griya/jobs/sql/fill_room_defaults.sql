SELECT row_seq,
       IF(s.kamar_mandi IS NULL, 1, m.kamar_mandi) AS KM,
       IF(s.kamar_mandi_pembantu IS NULL, 0, m.kamar_mandi_pembantu) AS KMP,
       IF(s.kamar_pembantu IS NULL, 0, m.kamar_pembantu) AS KP,
       IF(s.kamar_tidur IS NULL, 1, m.kamar_tidur) AS KT,
       IF(s.jumlah_lantai IS NULL, IF(s.luas_bangunan > s.luas_tanah, 2, 1), m.jumlah_lantai) AS Lantai,
       IF(s.jumlah_lantai IS NULL, IF(m.luas_bangunan > m.luas_tanah, 2, 1), m.jumlah_lantai) AS lantai_numeric
FROM staged_listings s JOIN parse_listing_measures m USING (row_seq)
WHERE s.luas_tanah IS NOT NULL
