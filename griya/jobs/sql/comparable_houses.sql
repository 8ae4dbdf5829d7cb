WITH sized AS (
    SELECT * FROM city_houses WHERE price IS NOT NULL AND luas_tanah IS NOT NULL AND luas_bangunan IS NOT NULL
), pairs AS (
    SELECT h.row_seq, c.row_seq AS comparable_row_seq,
           abs(h.luas_tanah - c.luas_tanah) + abs(h.luas_bangunan - c.luas_bangunan) AS distance,
           h.price, c.price AS comparable_price
    FROM sized h JOIN sized c ON c.kecamatan = h.kecamatan AND c.row_seq != h.row_seq
)
SELECT row_seq, (row_number() OVER (PARTITION BY row_seq ORDER BY distance, comparable_row_seq))::INTEGER AS place,
       * EXCLUDE (row_seq)
FROM pairs
QUALIFY place <= 5
