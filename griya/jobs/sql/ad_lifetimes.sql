SELECT id_iklan, min(day) AS first_seen, max(day) AS last_seen, (max(day) - min(day) + 1)::INTEGER AS days_listed,
       count(DISTINCT day)::INTEGER AS days_seen, max(max(day)) OVER () - max(day) <= 14 AS active
FROM staged_listings JOIN crawl_dates USING (batch_id)
WHERE id_iklan IS NOT NULL
GROUP BY id_iklan
