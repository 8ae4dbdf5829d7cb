SELECT row_seq, batch_id, id_iklan, kecamatan, price, luas_tanah, luas_bangunan, daya_listrik, furnishing, unit_price
FROM city_houses
