SELECT row_number() OVER (ORDER BY batch_id, row_seq, file_id, record_no) AS row_seq,
       * EXCLUDE (row_seq, file_id, record_no)
FROM (
    SELECT * FROM staged_listings WHERE batch_id NOT IN (SELECT batch_id FROM crawl_files)
    UNION ALL BY NAME
    SELECT * FROM stream_ingest_crawl_files
)
