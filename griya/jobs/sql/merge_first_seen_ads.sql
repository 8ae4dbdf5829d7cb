SELECT *
FROM (SELECT 'staged' AS origin, * FROM staged_listings UNION ALL SELECT 'raw', * FROM widen_listings)
QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY origin DESC, batch_id, row_seq) = 1
