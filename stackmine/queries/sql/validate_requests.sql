-- Each project's options with their defaults, and the first check that it fails.
WITH requests AS (
    SELECT project_id, coalesce(nullif(lang, ''), 'python') AS lang,
           coalesce(nullif(out_format, ''), 'dockerfile') AS out_format, nullif(only_rules, '') AS only_rules
    FROM projects
)
SELECT *, CASE WHEN out_format NOT IN ('dockerfile', 'install-commands', 'metadata') THEN 'format'
               WHEN only_rules NOT IN ('deps', 'assoc') THEN 'only'
               WHEN lang <> 'python' THEN 'language' END AS error
FROM requests
