SELECT *, min(batch_id) OVER (PARTITION BY id_iklan) AS first_batch_id
FROM (SELECT *, 'staged' AS origin FROM staged_listings UNION ALL SELECT *, 'raw' FROM widen_listings)
WHERE id_iklan IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY batch_id DESC, origin, row_seq DESC) = 1
