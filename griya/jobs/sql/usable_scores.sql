SELECT *, prediction - price AS error
FROM scored_cohorts
WHERE cohort IN ('ref', 'curr') AND price IS NOT NULL AND isfinite(prediction)
