SELECT * FROM staged_listings WHERE batch_id NOT IN (SELECT batch_id FROM raw_listings)
UNION ALL
SELECT * FROM widen_listings
