-- reading staging_after_crawl as staged_listings
SELECT * FROM publish_mart_snapshot
