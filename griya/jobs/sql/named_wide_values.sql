SELECT file_id, record_no, batch_id, names, fields AS texts
FROM wide_records
WHERE record_no > 0 AND len(fields) <= len(names)
