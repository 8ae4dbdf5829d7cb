WITH packed AS (
    SELECT *, [*COLUMNS(* EXCLUDE (row_seq, batch_id))] AS content FROM staged_listings
), marked AS (
    SELECT *, id_iklan IS NULL
              OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_iklan ORDER BY batch_id, row_seq) AS stays
    FROM packed
), runs AS (
    SELECT *, count(*) FILTER (stays) OVER (PARTITION BY id_iklan ORDER BY batch_id, row_seq) AS run FROM marked
)
SELECT * EXCLUDE (content, stays, run), count(*) OVER (PARTITION BY id_iklan, run) AS sightings
FROM runs
QUALIFY stays
