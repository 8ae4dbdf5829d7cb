SELECT row_seq, id_iklan, first(row_seq) OVER (PARTITION BY mart ORDER BY batch_id, row_seq) AS kept_row_seq,
       count(*) OVER (PARTITION BY mart) AS group_size
FROM mart_houses
WHERE kept
QUALIFY group_size > 1
