WITH answers AS (SELECT * FROM answers_for_hidden_houses WHERE row_seq % 5 = 0),
trials AS (
    SELECT 'impute_power' AS method, h.daya_listrik::VARCHAR AS truth, a.power::VARCHAR AS answer
    FROM city_houses h JOIN answers a USING (row_seq)
    UNION ALL
    SELECT 'impute_furnishing_nearest', h.furnishing, a.furnishing
    FROM city_houses h JOIN answers a USING (row_seq)
    UNION ALL
    SELECT 'impute_furnishing_knn', h.furnishing,
           CASE WHEN a.code = 2 THEN 'Furnished' WHEN a.code < 2 THEN 'Unfurnished' END
    FROM city_houses h JOIN answers a USING (row_seq)
)
SELECT method, count(truth) AS tested, count(truth || answer) AS answered,
       count(*) FILTER (truth = answer) AS correct, correct / nullif(tested, 0) AS accuracy
FROM (VALUES ('impute_power'), ('impute_furnishing_nearest'), ('impute_furnishing_knn')) methods(method)
LEFT JOIN trials USING (method)
GROUP BY method
