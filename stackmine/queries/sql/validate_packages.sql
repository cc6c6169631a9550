-- Each package with the name it installs under, if it can be installed.
SELECT DISTINCT pkg_system, pkg_key, pkg_system = 'apt' OR (pkg_system = 'pip' AND valid.is_valid IS TRUE) AS is_valid,
       CASE pkg_system WHEN 'apt' THEN pkg_key WHEN 'pip' THEN registry_name END AS install_name
FROM normalize_packages
LEFT JOIN (SELECT * FROM registry_snapshot WHERE is_valid) AS valid USING (pkg_key)
