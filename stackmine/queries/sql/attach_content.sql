-- Each saved file with the newest response for its URL.
SELECT file_id, ftype, url, http_status, body_text AS file_text,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN body_text IS NULL THEN 'undecodable' ELSE 'saved' END AS outcome
FROM (SELECT file_id, ftype, remote_path || '/' || fname AS url FROM build_files)
LEFT JOIN latest_responses USING (url)
