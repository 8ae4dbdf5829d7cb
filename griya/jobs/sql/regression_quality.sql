SELECT * EXCLUDE (bin, bin_low, bin_high) FROM quality_by_cohort_and_bin WHERE bin = 0
