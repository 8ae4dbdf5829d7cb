SELECT url, count(DISTINCT page_id) AS attempts, max(batch_id) AS last_batch_id,
       last(status ORDER BY batch_id, page_id) AS last_status
FROM listing_pages
GROUP BY url
HAVING count(*) FILTER (status = 200 AND html != '') = 0 AND coalesce(last_status, 0) NOT IN (404, 410)
