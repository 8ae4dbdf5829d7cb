SELECT *, count(*) OVER (PARTITION BY id_iklan) AS copies
FROM staged_listings
QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY batch_id, row_seq) = 1
