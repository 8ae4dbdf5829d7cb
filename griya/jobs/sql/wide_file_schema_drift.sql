WITH headers AS (
    SELECT DISTINCT f.file_id, f.batch_id, coalesce(h.names, []) AS names, (SELECT layout FROM staging_layout) AS layout
    FROM wide_files f LEFT JOIN wide_records h ON h.file_id = f.file_id AND h.record_no = 0
)
SELECT file_id, batch_id,
       coalesce(array_to_string(list_filter(layout, lambda name: name NOT IN names), ','), '') AS missing,
       coalesce(array_to_string(list_filter(names, lambda name: name NOT IN layout), ','), '') AS unknown,
       len(list_filter(range(1, 33), lambda n: names[n] != layout[n]))::INTEGER AS misplaced,
       names = layout AS conforms
FROM headers
