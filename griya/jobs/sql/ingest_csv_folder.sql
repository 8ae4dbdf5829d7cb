-- A name that no visible file can have gives way to its hash.
WITH latest AS (
    SELECT IF(regexp_matches(file_name, '^([.]|$)|/'), sha256(file_name), file_name) AS file_name,
           max(file_id) AS file_id
    FROM crawl_files
    GROUP BY 1
)
SELECT file_name, record_no,
       (SELECT coalesce(max(row_seq), 0) FROM staged_listings)
           + row_number() OVER (ORDER BY file_name, record_no) AS row_seq,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM staged_listings) AS batch_id,
       * EXCLUDE (file_id, file_name, record_no, batch_id)
FROM latest JOIN stream_ingest_crawl_files USING (file_id)
