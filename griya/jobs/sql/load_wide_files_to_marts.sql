-- reading staging_after_wide_files as staged_listings
SELECT * FROM build_bi_mart
