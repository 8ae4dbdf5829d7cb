WITH counts AS (
    SELECT column_name, value, count(*) AS copies
    FROM staged_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, batch_id))))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(max(copies) FILTER (value IS NULL), 0) AS nulls,
       coalesce(max(copies) FILTER (value = ''), 0) AS empties,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(layout) AS column_name FROM staging_layout) LEFT JOIN counts USING (column_name)
GROUP BY column_name
