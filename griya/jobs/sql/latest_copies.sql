SELECT *
FROM staged_listings
QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY batch_id DESC, row_seq DESC) = 1
