WITH RECURSIVE common AS (
    SELECT *, (SELECT count(DISTINCT row_seq) FROM ad_amenities) AS total, count(*) OVER (PARTITION BY amenity) AS own
    FROM ad_amenities
), subsets(row_seq, total, bundle, bundle_size, last, by_chance) AS (
    SELECT row_seq, total, amenity, 1, amenity, own / total FROM common WHERE own * 50 >= total
    UNION ALL
    SELECT s.row_seq, s.total, s.bundle || ',' || c.amenity, s.bundle_size + 1, c.amenity, s.by_chance * c.own / c.total
    FROM subsets s JOIN common c ON c.row_seq = s.row_seq AND c.amenity > s.last AND c.own * 50 >= c.total
)
SELECT bundle, bundle_size, count(*) AS ads, count(*) / total AS support, count(*) / total / min(by_chance) AS lift
FROM subsets
GROUP BY bundle, bundle_size, total
HAVING count(*) >= 5 AND count(*) * 50 >= total
