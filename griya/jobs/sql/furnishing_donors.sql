-- Every house without furnishing against every labelled house of its district, nearest first.
SELECT h.row_seq, d.furnishing,
       row_number() OVER (PARTITION BY h.row_seq
                          ORDER BY abs(c.median_unit_price - h.unit_price), d.furnishing DESC) AS place
FROM city_houses h
JOIN furnishing_classes c ON (c.kota, c.kecamatan) = (h.kota, h.kecamatan)
JOIN city_houses d ON d.kota = c.kota AND d.kecamatan = c.kecamatan AND d.furnishing = c.furnishing
WHERE h.furnishing IS NULL AND h.unit_price IS NOT NULL AND c.median_unit_price IS NOT NULL
QUALIFY place <= 3
