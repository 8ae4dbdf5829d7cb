SELECT h.row_seq, h.kecamatan, coalesce(h.furnishing, d.furnishing) AS furnishing, d.furnishing IS NOT NULL AS imputed
FROM city_houses h LEFT JOIN furnishing_donors d ON d.row_seq = h.row_seq AND d.place = 1
