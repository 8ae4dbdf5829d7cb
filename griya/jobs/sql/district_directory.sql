SELECT kota, kecamatan, ads, count(*) OVER place AS spellings,
       first(kota) OVER place AS usual_kota, first(kecamatan) OVER place AS usual_kecamatan
FROM (
    SELECT kota, kecamatan, count(*) AS ads
    FROM dedupe_listings JOIN normalize_listing_labels USING (row_seq)
    WHERE kota IS NOT NULL
    GROUP BY ALL
)
WINDOW place AS (PARTITION BY lower(trim(kota, ' ')), lower(trim(kecamatan, ' ')) ORDER BY ads DESC, kota, kecamatan
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
