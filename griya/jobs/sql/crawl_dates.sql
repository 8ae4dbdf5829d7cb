SELECT batch_id, crawled_at::DATE AS day, date_trunc('week', crawled_at)::DATE AS week_start
FROM crawl_batches
WHERE crawled_at IS NOT NULL
