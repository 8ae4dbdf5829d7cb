WITH cells AS (
    SELECT row_seq, batch_id, column_name, value
    FROM staged_listings
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        harga, luas_tanah, luas_bangunan, daya_listrik, jumlah_lantai, kamar_mandi, kamar_mandi_pembantu,
        kamar_pembantu, kamar_tidur))
)
SELECT c.batch_id, column_name, count(*) AS row_count, count(*) - count(c.value) AS absent,
       count(v.raw_value) AS unreadable, unreadable / row_count AS unreadable_share
FROM cells c LEFT JOIN validate_staging v USING (row_seq, column_name)
GROUP BY c.batch_id, column_name
