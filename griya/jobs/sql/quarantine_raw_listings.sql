SELECT row_seq, batch_id,
       CASE WHEN spesifikasi = 'spesifikasi' THEN 'header'
            WHEN spesifikasi IS NULL OR spesifikasi = '' THEN 'missing'
            WHEN pairs IS NULL THEN 'malformed'
            WHEN len(pairs) = 0 THEN 'empty_list'
            WHEN list_count(names) < len(names) THEN 'null_key'
            WHEN list_unique(names) < len(names) THEN 'repeated_key' END AS reason,
       pairs IS NULL AS rejected, spesifikasi
FROM spec_pairs
WHERE reason IS NOT NULL
