WITH binned AS (
    SELECT *, min(price::HUGEINT) OVER () AS low, max(price) OVER () - low AS span,
           IF(span = 0, 1, least(10, 1 + 10 * (price - low) // nullif(span, 0)))::INTEGER AS bin
    FROM usable_scores
)
SELECT cohort, coalesce(bin, 0) AS bin, min(low) + (bin - 1) * min(span) / 10 AS bin_low,
       min(low) + bin * min(span) / 10 AS bin_high, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mae,
       100 * avg(abs(error / nullif(price, 0))) AS mape, sqrt(avg(error * error)) AS rmse,
       IF(min(price) < max(price), 1 - sum(error * error) / nullif(count(*) * var_pop(price), 0), NULL) AS r2
FROM binned
GROUP BY GROUPING SETS ((cohort), (cohort, bin))
