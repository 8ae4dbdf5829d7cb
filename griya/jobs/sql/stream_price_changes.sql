SELECT id_iklan, first(price ORDER BY batch_id, row_seq) AS first_price,
       last(price ORDER BY batch_id, row_seq) AS last_price, last_price - first_price AS price_change,
       min(price) AS lowest_price, max(batch_id) AS last_batch_id
FROM priced_sightings
GROUP BY id_iklan
HAVING first_price != last_price
