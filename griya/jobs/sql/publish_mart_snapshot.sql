WITH earliest AS (
    SELECT * FROM mart_houses WHERE kept QUALIFY row_number() OVER (PARTITION BY mart ORDER BY batch_id, row_seq) = 1
)
SELECT * REPLACE (nullif(Kecamatan, '') AS Kecamatan)
FROM (SELECT 1 + row_number() OVER (ORDER BY batch_id, row_seq) AS sheet_row, mart.* FROM earliest)
