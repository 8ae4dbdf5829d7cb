WITH ads AS (
    SELECT row_seq, a.alamat, m.luas_tanah, m.luas_bangunan
    FROM dedupe_listings a JOIN parse_listing_measures m USING (row_seq)
    WHERE a.alamat IS NOT NULL AND m.luas_tanah IS NOT NULL
), nearest AS (
    SELECT r.row_seq, r.luas_tanah, d.luas_bangunan AS donated
    FROM ads r LEFT JOIN ads d ON d.alamat = r.alamat AND d.luas_bangunan IS NOT NULL
    WHERE r.luas_bangunan IS NULL
    QUALIFY row_number() OVER (PARTITION BY r.row_seq ORDER BY abs(d.luas_tanah - r.luas_tanah), d.row_seq) <= 3
)
SELECT row_seq, luas_tanah, count(donated)::INTEGER AS donors, avg(donated) AS luas_bangunan
FROM nearest
GROUP BY ALL
