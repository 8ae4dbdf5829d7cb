WITH loaded AS (
    SELECT batch_id, count(*) AS row_count, count(*) - count(id_iklan) AS null_ids, count(DISTINCT id_iklan) AS ads,
           count(DISTINCT id_iklan) FILTER (batch_id = debut) AS new_ads
    FROM (SELECT *, min(batch_id) OVER (PARTITION BY id_iklan) AS debut FROM staged_listings)
    GROUP BY batch_id
)
SELECT batch_id, coalesce(row_count, 0) AS row_count, coalesce(null_ids, 0) AS null_ids, coalesce(ads, 0) AS ads,
       coalesce(new_ads, 0) AS new_ads, b.run_kind IS NOT NULL AS logged, b.crawled_at::DATE AS crawl_date,
       EXISTS (FROM crawl_batches e WHERE e.batch_id < b.batch_id AND e.crawled_at > b.crawled_at) AS late
FROM loaded FULL JOIN crawl_batches b USING (batch_id)
