-- The base columns come first, so that a pair of the same name cannot take their place.
SELECT * EXCLUDE (harga, alamat, fasilitas, spesifikasi, pairs, names),
       ['harga', 'alamat', 'fasilitas'] || names AS names,
       [harga, alamat, fasilitas] || list_transform(pairs, lambda pair: pair.value) AS texts
FROM spec_pairs
WHERE pairs IS NOT NULL
