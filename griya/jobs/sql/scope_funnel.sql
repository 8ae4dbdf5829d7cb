WITH in_city AS (SELECT * FROM dedupe_listings WHERE string_split(alamat, ',')[2] = ' Tangerang'),
houses AS (SELECT * FROM in_city WHERE tipe_properti = 'Rumah'),
steps(step_no, step, remaining) AS (
    SELECT 1, 'staged', count(*) FROM staged_listings
    UNION ALL SELECT 2, 'first_copy', count(*) FROM dedupe_listings
    UNION ALL SELECT 3, 'city', count(*) FROM in_city
    UNION ALL SELECT 4, 'house', count(*) FROM houses
    UNION ALL SELECT 5, 'freehold', count(*) FROM houses WHERE sertifikat = 'SHM - Sertifikat Hak Milik'
    UNION ALL SELECT 6, 'land_area', count(*) FROM city_houses
    UNION ALL SELECT 7, 'distinct', count(DISTINCT mart) FROM mart_houses
    UNION ALL SELECT 8, 'bounds', count(*) FROM build_bi_mart
)
SELECT *, coalesce(lag(remaining) OVER (ORDER BY step_no) - remaining, 0) AS removed FROM steps
