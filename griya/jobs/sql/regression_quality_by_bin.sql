SELECT * FROM quality_by_cohort_and_bin WHERE bin > 0
