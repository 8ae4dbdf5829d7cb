-- reading houses_on_grid as unscored
SELECT feature, grid_value, count(prediction) AS n, avg(prediction) AS mean_prediction
FROM feature_grid LEFT JOIN predictions USING (feature, grid_value)
GROUP BY ALL
