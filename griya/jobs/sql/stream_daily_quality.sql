SELECT cohort, scored_at::DATE AS score_date, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mae,
       100 * avg(abs(error / nullif(price, 0))) AS mape, sqrt(avg(error * error)) AS rmse,
       IF(min(price) < max(price), 1 - sum(error * error) / nullif(count(*) * var_pop(price), 0), NULL) AS r2
FROM usable_scores
WHERE scored_at IS NOT NULL
GROUP BY cohort, score_date
