-- The first successful fetch within a day of each listing.
SELECT entry_id, listed.url, min(fetched_at) AS first_fetched_at, first_fetched_at IS NULL AS is_overdue
FROM listed_urls AS listed
LEFT JOIN fetch_log ON fetch_log.url = listed.url AND http_status = 200 AND body IS NOT NULL
                   AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 24 HOURS
GROUP BY entry_id, listed.url
