-- The valid packages of each accepted project, in the order in which its walk finishes them.
SELECT project_id, (row_number() OVER (PARTITION BY project_id ORDER BY step))::INT AS install_pos,
       package[1] AS pkg_system, package[2] AS pkg_key, coalesce(registry_name, package[2]) AS install_name,
       rules IS NOT NULL AS is_direct, package <> root AS is_transitive
FROM walks_of_imports JOIN validate_requests USING (project_id) LEFT JOIN roots_of_imports USING (project_id, package)
WHERE error IS NULL AND (package[1] = 'apt' OR registry_name IS NOT NULL)
