WITH means AS (
    SELECT row_seq, avg(IF(furnishing = 'Furnished', 2, 1)) AS mean FROM furnishing_donors GROUP BY ALL
)
SELECT row_seq, kecamatan,
       CASE furnishing WHEN 'Unfurnished' THEN 1 WHEN 'Furnished' THEN 2 ELSE mean END AS code,
       IF(code = 2, 2, 1)::BIGINT AS kondisi_perabotan,
       mean IS NOT NULL AS imputed
FROM city_houses LEFT JOIN means USING (row_seq)
