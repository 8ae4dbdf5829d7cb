SELECT row_seq, batch_id, id_iklan, harga, alamat, copies FROM dedupe_listings
