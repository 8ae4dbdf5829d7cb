-- reading newly_crawled_houses as unscored
SELECT * FROM predictions
