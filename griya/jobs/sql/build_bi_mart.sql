SELECT DISTINCT mart.* FROM mart_houses WHERE kept
