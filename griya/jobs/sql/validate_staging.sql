WITH checks AS (
    SELECT row_seq, s.batch_id,
           unnest(['harga', 'luas_tanah', 'luas_bangunan', 'daya_listrik', 'jumlah_lantai', 'kamar_mandi',
                   'kamar_mandi_pembantu', 'kamar_pembantu', 'kamar_tidur']) AS column_name,
           unnest([s.harga, s.luas_tanah, s.luas_bangunan, s.daya_listrik, s.jumlah_lantai, s.kamar_mandi,
                   s.kamar_mandi_pembantu, s.kamar_pembantu, s.kamar_tidur]) AS raw_value,
           unnest([p.price, m.luas_tanah, m.luas_bangunan, m.daya_listrik, m.jumlah_lantai, m.kamar_mandi,
                   m.kamar_mandi_pembantu, m.kamar_pembantu, m.kamar_tidur]) AS number
    FROM staged_listings s JOIN parse_listing_prices p USING (row_seq) JOIN parse_listing_measures m USING (row_seq)
)
SELECT row_seq, column_name, batch_id, raw_value, row_seq IN (SELECT row_seq FROM city_houses) AS in_scope
FROM checks
WHERE number IS NULL AND (column_name = 'harga' OR raw_value IS NOT NULL)
  AND NOT (column_name = 'daya_listrik' AND raw_value IN ('Lainnya Watt', 'lainnya Watt'))
