SELECT DISTINCT row_seq, lower(trim(piece, ' ')) AS amenity
FROM (SELECT row_seq, unnest(string_split(fasilitas, ',')) AS piece FROM dedupe_listings)
WHERE amenity != ''
