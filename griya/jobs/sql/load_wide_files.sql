-- reading named_wide_values as named_values
SELECT * FROM widen_listings
