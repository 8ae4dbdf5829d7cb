SELECT *, price::DOUBLE / nullif(luas_tanah + luas_bangunan, 0) AS unit_price
FROM freehold_sightings
WHERE row_seq IN (SELECT row_seq FROM dedupe_listings)
