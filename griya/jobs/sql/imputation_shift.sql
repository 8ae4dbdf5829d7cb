SELECT batch_id, row_seq, b.kecamatan, b.power AS power_before, a.power AS power_after,
       b.furnishing AS furnishing_before, a.furnishing AS furnishing_after
FROM imputed_values b JOIN imputed_values_after_load a USING (batch_id, row_seq)
WHERE batch_id NOT IN (SELECT batch_id FROM raw_listings)
  AND (b.power IS DISTINCT FROM a.power OR b.furnishing IS DISTINCT FROM a.furnishing)
