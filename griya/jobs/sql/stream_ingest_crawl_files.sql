-- reading read_crawl_files as raw_listings
SELECT * FROM widen_listings
