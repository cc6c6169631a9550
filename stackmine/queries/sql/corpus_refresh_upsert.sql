-- The saved corpus with the successful fetches of the new crawl merged in.
WITH stored AS (
    SELECT ftype, remote_path || '/' || fname AS url, file_text, saved_at
    FROM build_files
    QUALIFY row_number() OVER (PARTITION BY ftype, url ORDER BY saved_at DESC, file_id DESC) = 1
), incoming AS (
    SELECT ftype, url, body_text, fetched_at
    FROM file_catalog JOIN latest_responses USING (url)
    WHERE http_status = 200 AND body_text IS NOT NULL
), merged AS (
    SELECT *, CASE WHEN saved_at IS NULL THEN 'inserted'
                   WHEN fetched_at > saved_at AND body_text IS DISTINCT FROM file_text THEN 'updated'
                   ELSE 'kept' END AS merge_action
    FROM stored FULL JOIN incoming USING (ftype, url)
)
SELECT ftype, url, if(merge_action = 'kept', file_text, body_text) AS file_text,
       if(merge_action = 'kept', saved_at, fetched_at) AS saved_at, merge_action
FROM merged
