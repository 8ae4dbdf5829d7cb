SELECT id_iklan, batch_id, row_seq, price
FROM staged_listings JOIN parse_listing_prices USING (row_seq)
WHERE id_iklan IS NOT NULL AND price IS NOT NULL
