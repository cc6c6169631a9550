-- The number of rows with each kind of flaw in the exported graph.
SELECT 'unknown_system' AS check_name, count(*) AS n_rows FROM packages WHERE pkg_system NOT IN ('pip', 'apt')
UNION ALL
SELECT 'duplicate_package', count(*) FROM normalize_packages WHERE package_id <> canonical_id
UNION ALL
SELECT 'package_without_version', count(*) FROM packages ANTI JOIN package_versions USING (package_id)
UNION ALL
SELECT 'orphan_version', count(*) FROM package_versions ANTI JOIN packages USING (package_id)
UNION ALL
SELECT 'orphan_link', count(*) FROM resource_links ANTI JOIN package_versions USING (version_id)
UNION ALL
SELECT 'bad_link', count(*) FROM resource_links
WHERE coalesce(resource_name, '') = '' OR link_type NOT IN ('provides', 'needs')
UNION ALL
SELECT 'repeated_link', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM resource_links)) FROM resource_links
UNION ALL
SELECT 'orphan_association', count(*) FROM associations
WHERE src_id NOT IN (SELECT package_id FROM packages) OR dst_id NOT IN (SELECT package_id FROM packages)
UNION ALL
SELECT 'self_association', count(*) FROM associations WHERE src_id = dst_id
UNION ALL
SELECT 'bad_measure', count(*) FROM associations
WHERE (confidence BETWEEN 0 AND 1 AND isfinite(lift) AND lift >= 0) IS NOT TRUE
