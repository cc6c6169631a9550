-- The modules that any version of a package provides or needs.
SELECT DISTINCT pkg_system, pkg_key, link_type, resource_name
FROM resource_links JOIN package_versions USING (version_id) JOIN normalize_packages USING (package_id)
WHERE resource_name <> '' AND link_type IN ('provides', 'needs')
