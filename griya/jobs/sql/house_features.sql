SELECT row_seq, h.id_iklan, v.code, h.price, h.kecamatan AS Kecamatan,
       IF(v.code = 2, 2, 1)::BIGINT AS kondisi_perabotan, h.luas_bangunan, h.luas_tanah, v.power AS daya_listrik
FROM city_houses h JOIN imputed_values v USING (row_seq)
WHERE h.price > 150 AND h.price < 10000
