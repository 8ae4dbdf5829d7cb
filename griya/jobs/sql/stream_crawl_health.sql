SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS fetch_hour, count(*) AS fetches,
       count(*) FILTER (status = 200 AND html != '') AS succeeded, count(*) FILTER (status = 429) AS throttled,
       fetches - succeeded - throttled AS failed
FROM (SELECT DISTINCT * FROM listing_pages)
WHERE fetched_at IS NOT NULL
GROUP BY fetch_date, fetch_hour
