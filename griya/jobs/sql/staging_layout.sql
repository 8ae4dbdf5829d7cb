SELECT list(column_name)[3:] AS layout FROM (DESCRIBE staged_listings)
