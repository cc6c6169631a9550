-- One row per listed file.
SELECT min(entry_id) AS file_id, ftype, url, regexp_replace(url, '/[^/]*$', '') AS remote_path,
       string_split(url, '/')[-1] AS fname, count(*) AS n_listed
FROM listed_urls
GROUP BY ftype, url
