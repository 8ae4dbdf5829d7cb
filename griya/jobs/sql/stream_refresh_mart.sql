-- reading renumbered_staging as staged_listings
SELECT * FROM build_bi_mart
