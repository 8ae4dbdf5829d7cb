WITH firsts AS (
    SELECT batch_id, replace(lower(keterangan), ' ', '_') AS column_name, nullif(qty, '') AS value
    FROM explode_listing_specs
    WHERE column_name NOT IN ('', 'row_seq', 'batch_id', 'harga', 'alamat', 'fasilitas')
    QUALIFY row_number() OVER (PARTITION BY row_seq, column_name ORDER BY pos) = 1
)
SELECT column_name, (row_number() OVER (ORDER BY column_name))::INTEGER AS position, count(value) AS filled,
       min(batch_id) AS first_batch_id, list_contains((SELECT layout FROM staging_layout), column_name) AS known
FROM firsts
GROUP BY column_name
