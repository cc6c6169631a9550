-- The valid pip packages that each project's imports lead to, whatever its language.
WITH modules AS (
    SELECT DISTINCT module_name FROM parsed_imports
), candidates AS (
    SELECT module_name, replace(lower(module_name), '_', '-') AS pkg_key FROM modules
    UNION
    SELECT module_name, pkg_key FROM modules JOIN package_links ON starts_with(module_name, resource_name)
    WHERE link_type = 'provides' AND pkg_system = 'pip'
)
SELECT DISTINCT project_id, coalesce(only_rules, 'all') AS rules, ['pip', pkg_key] AS package
FROM validate_requests JOIN parsed_imports USING (project_id) JOIN candidates USING (module_name)
JOIN registry_snapshot USING (pkg_key)
WHERE is_valid
