WITH RECURSIVE shown AS (
    SELECT DISTINCT id_iklan, alamat, harga, fasilitas, luas_tanah, luas_bangunan
    FROM staged_listings
    WHERE id_iklan IS NOT NULL
), links AS (
    SELECT DISTINCT a.id_iklan AS one, b.id_iklan AS other
    FROM shown a JOIN shown b USING (alamat, harga, fasilitas, luas_tanah, luas_bangunan)
), reachable(id_iklan, other) AS (
    SELECT id_iklan, id_iklan FROM shown
    UNION
    SELECT r.id_iklan, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT id_iklan, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reachable GROUP BY id_iklan
