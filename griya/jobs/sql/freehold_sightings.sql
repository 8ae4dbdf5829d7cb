SELECT row_seq, s.batch_id, s.id_iklan, s.fasilitas, l.* EXCLUDE (row_seq), r.* EXCLUDE (row_seq), p.price,
       m.luas_tanah, m.daya_listrik, IF(s.luas_bangunan IS NULL, m.luas_tanah, m.luas_bangunan) AS luas_bangunan
FROM staged_listings s
JOIN normalize_listing_labels l USING (row_seq)
JOIN parse_listing_prices p USING (row_seq)
JOIN parse_listing_measures m USING (row_seq)
JOIN fill_room_defaults r USING (row_seq)
WHERE s.tipe_properti = 'Rumah' AND s.sertifikat = 'SHM - Sertifikat Hak Milik' AND l.kota IS NOT NULL
