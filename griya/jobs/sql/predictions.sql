-- Walks every tree for every row of `unscored`, which a statement supplies by reading another table as it.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS house_no,
           MAP {'kondisi_perabotan': kondisi_perabotan::DOUBLE, 'luas_bangunan': luas_bangunan::DOUBLE,
                'luas_tanah': luas_tanah::DOUBLE, 'daya_listrik': nullif(daya_listrik, 'nan'::DOUBLE)} AS numbers
    FROM unscored
), walk(house_no, tree_no, slot) AS (
    SELECT house_no, tree_no, slot FROM numbered, price_model_nodes WHERE slot = 1
    UNION ALL
    SELECT house_no, tree_no,
           2 * slot + IF(CASE WHEN n.feature = 'kecamatan' AND h.kecamatan IS NOT NULL THEN h.kecamatan = n.category
                              WHEN h.numbers[n.feature] IS NULL THEN n.missing_left
                              ELSE h.numbers[n.feature] < nullif(n.threshold, 'nan'::DOUBLE) END, 0, 1)
    FROM walk JOIN price_model_nodes n USING (tree_no, slot) JOIN numbered h USING (house_no)
    WHERE n.feature IS NOT NULL
), totals AS (
    SELECT house_no, sum(leaf_value ORDER BY tree_no) AS total
    FROM walk JOIN price_model_nodes USING (tree_no, slot)
    WHERE feature IS NULL
    GROUP BY house_no
)
SELECT * EXCLUDE (house_no, numbers, total), coalesce(total, 0) AS prediction
FROM numbered LEFT JOIN totals USING (house_no)
