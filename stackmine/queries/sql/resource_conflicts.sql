-- The modules with several providers or none.
WITH resources AS (
    SELECT resource_name, count(*) FILTER (link_type = 'needs') AS n_needers,
           coalesce(list_sort(list(pkg_system || ':' || pkg_key) FILTER (link_type = 'provides')), []) AS providers
    FROM package_links
    GROUP BY resource_name
)
SELECT resource_name, if(len(providers) = 0, 'unprovided', 'ambiguous') AS problem, providers, n_needers
FROM resources
WHERE len(providers) <> 1
