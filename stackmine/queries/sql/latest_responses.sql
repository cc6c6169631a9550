-- The newest response of each URL, and how often it was tried.
SELECT url, fetched_at, http_status, try(decode(body)) AS body_text, n_attempts
FROM fetch_log
JOIN (SELECT url, count(DISTINCT fetch_id) AS n_attempts FROM fetch_log GROUP BY url) USING (url)
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
