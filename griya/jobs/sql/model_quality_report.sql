-- reading report_scores as scored_cohorts
SELECT * EXCLUDE (bin_low, bin_high) FROM quality_by_cohort_and_bin
