WITH batches AS (
    SELECT batch_id, count(*) AS row_count, list(content ORDER BY content) AS contents
    FROM (SELECT batch_id, [*COLUMNS(* EXCLUDE (row_seq, batch_id))] AS content FROM staged_listings)
    GROUP BY batch_id
)
SELECT batch_id, row_count, min(batch_id) OVER (PARTITION BY contents) AS original_batch_id,
       original_batch_id != batch_id AS is_reload
FROM batches
