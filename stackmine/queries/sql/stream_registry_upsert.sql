-- The newest usable answer for each pip package, with its time.
WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS record FROM registry_log
)
-- Unicode lower-cases the dotted capital I to two code points, where DuckDB gives one.
SELECT replace(lower(replace(asked_name, chr(304), 'i' || chr(775))), '_', '-') AS pkg_key,
       record ->> '$.info.name' AS registry_name,
       coalesce(list_sum(json_array_length(record, '$.releases.*')), 0)::BIGINT AS n_release_files,
       n_release_files > 0 AS is_valid, fetched_at
FROM parsed
WHERE http_status = 404 OR json_type(record, '$.info.name') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY pkg_key ORDER BY fetched_at DESC, lookup_id DESC) = 1
