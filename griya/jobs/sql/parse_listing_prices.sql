WITH pieces AS (
    SELECT row_seq,
           regexp_extract_all(harga, '[0-9]+') AS runs,
           CASE WHEN contains(harga, 'Triliun') THEN 'Triliun'
                WHEN contains(harga, 'Miliar') THEN 'Miliar'
                WHEN contains(harga, 'Juta') THEN 'Juta' END AS unit,
           CASE unit WHEN 'Triliun' THEN 1000000 WHEN 'Miliar' THEN 1000 WHEN 'Juta' THEN 1 END AS factor
    FROM staged_listings
)
SELECT row_seq, unit,
       CASE WHEN len(runs) IN (1, 2)
            THEN try_cast(trunc(try_cast(array_to_string(runs, '.') AS DOUBLE) * factor) AS BIGINT) END AS price,
       CASE WHEN len(runs) IN (1, 2)
            THEN try((runs[1]::HUGEINT * factor
                      + rpad(coalesce(runs[2], ''), 6, '0')::BIGINT * factor // 1000000)::BIGINT) END AS price_exact
FROM pieces
