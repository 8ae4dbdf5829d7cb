SELECT row_seq, h.batch_id, h.kecamatan, p.daya_listrik AS power, n.furnishing, k.code
FROM city_houses h
JOIN impute_power p USING (row_seq)
JOIN impute_furnishing_nearest n USING (row_seq)
JOIN impute_furnishing_knn k USING (row_seq)
