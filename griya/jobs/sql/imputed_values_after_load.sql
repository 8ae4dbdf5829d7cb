-- reading renumbered_staging as staged_listings
SELECT v.* REPLACE (s.stamped_row_seq AS row_seq)
FROM imputed_values v JOIN staged_listings s ON s.row_seq = v.row_seq
