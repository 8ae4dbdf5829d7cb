WITH names AS (
    SELECT ['komplek', 'Listrik', 'Lantai', 'KM', 'KMP', 'KP', 'KT', 'LB', 'LT', 'carport/Garage'] AS names
), cells AS (
    SELECT price, unnest(names) AS column_name,
           unnest([komplek, Listrik, Lantai, KM, KMP, KP, KT, LB, LT, carport_garage]) AS value
    FROM build_bi_mart, names
), ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
              (rank() OVER by_price + count(*) OVER by_price) / 2 AS price_rank
    FROM cells
    WINDOW by_value AS (PARTITION BY column_name ORDER BY value), by_price AS (PARTITION BY column_name ORDER BY price)
)
SELECT column_name, count(price) AS n, nullif(corr(value, price), 'nan'::DOUBLE) AS pearson,
       nullif(corr(value_rank, price_rank), 'nan'::DOUBLE) AS spearman
FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN ranked USING (column_name)
GROUP BY column_name
