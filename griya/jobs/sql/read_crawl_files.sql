SELECT file_id, record_no, batch_id, nullif(fields[1], '') AS harga, nullif(fields[2], '') AS alamat,
       nullif(fields[3], '') AS fasilitas, nullif(fields[4], '') AS spesifikasi
FROM csv_records
WHERE record_no > 0 AND len(fields) <= 4
