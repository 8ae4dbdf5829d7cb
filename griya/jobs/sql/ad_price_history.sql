WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY id_iklan ORDER BY batch_id, row_seq) AS changed
    FROM priced_sightings
), versions AS (
    SELECT id_iklan, version::INTEGER AS version, price, min(batch_id) AS from_batch_id, count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id_iklan ORDER BY batch_id, row_seq) AS version
          FROM marked)
    GROUP BY ALL
)
SELECT id_iklan, version, price, from_batch_id, lead(from_batch_id) OVER ad AS to_batch_id, sightings,
       price - lag(price) OVER ad AS price_change
FROM versions
WINDOW ad AS (PARTITION BY id_iklan ORDER BY version)
