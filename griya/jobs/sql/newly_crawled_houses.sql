-- reading widen_listings as staged_listings
SELECT row_seq, id_iklan, price, kecamatan,
       (CASE furnishing WHEN 'Unfurnished' THEN 1 WHEN 'Furnished' THEN 2 END)::BIGINT AS kondisi_perabotan,
       luas_bangunan, luas_tanah, daya_listrik
FROM freehold_sightings
WHERE kota = ' Tangerang'
