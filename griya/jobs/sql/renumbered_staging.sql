-- Staging after the load, with a row_seq that is unique again and keeps the order.
SELECT * REPLACE (row_number() OVER (ORDER BY batch_id, row_seq) AS row_seq), row_seq AS stamped_row_seq
FROM append_raw_batches
