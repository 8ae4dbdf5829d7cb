SELECT row_seq, column_name, id_iklan, found, bound
FROM (
    SELECT row_seq, id_iklan,
           unnest(['price', 'Listrik', 'KM', 'Lantai', 'KMP', 'KP', 'KT', 'LB', 'LT']) AS column_name,
           unnest([mart.price, mart.Listrik, mart.KM, mart.Lantai, mart.KMP, mart.KP, mart.KT, mart.LB, mart.LT]) AS found,
           unnest([10000, 20000, 10, 4, 2, 2, 20, 1000, 1000])::BIGINT AS bound
    FROM mart_houses
)
WHERE found IS NULL OR found > bound OR (found = bound AND column_name IN ('price', 'Listrik', 'KM'))
