-- Each node with the package it belongs to.
SELECT package_id, pkg_system, pkg_name,
       -- Unicode lower-cases the dotted capital I to two code points, where DuckDB gives one.
       if(pkg_system = 'pip', replace(lower(replace(pkg_name, chr(304), 'i' || chr(775))), '_', '-'), pkg_name)
           AS pkg_key,
       min(package_id) OVER package AS canonical_id, count(*) OVER package AS n_nodes
FROM packages
WINDOW package AS (PARTITION BY pkg_system, pkg_key)
