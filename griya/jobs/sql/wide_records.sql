-- reading wide_files as crawl_files
SELECT r.*, list_transform(h.fields, lambda label: replace(lower(label), ' ', '_')) AS names
FROM csv_records r JOIN csv_records h ON h.file_id = r.file_id AND h.record_no = 0
