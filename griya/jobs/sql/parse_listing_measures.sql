WITH numbers AS (
    SELECT row_seq,
           try_cast(regexp_extract(replace(daya_listrik, 'Watt', ''),
                                   '^[[:space:]]*([+-]?[0-9]{1,18}(\.[0-9]+)?)[[:space:]]*$', 1) AS DOUBLE) AS watts,
           list_transform(
               [replace(luas_tanah, 'm²', ''), replace(luas_bangunan, 'm²', ''), jumlah_lantai, kamar_mandi,
                kamar_mandi_pembantu, kamar_pembantu, kamar_tidur],
               lambda text: try_cast(regexp_extract(text, '^[[:space:]]*([+-]?[0-9]{1,18})[[:space:]]*$', 1) AS BIGINT)
           ) AS whole
    FROM staged_listings
)
SELECT row_seq, whole[1] AS luas_tanah, whole[2] AS luas_bangunan, watts AS daya_listrik, whole[3] AS jumlah_lantai,
       whole[4] AS kamar_mandi, whole[5] AS kamar_mandi_pembantu, whole[6] AS kamar_pembantu, whole[7] AS kamar_tidur
FROM numbers
