-- Every package that an accepted project reaches, found breadth first.
WITH RECURSIVE levels AS (
    SELECT project_id, rules, 0 AS hops, list(package) AS frontier, list(package) AS seen
    FROM roots_of_imports GROUP BY ALL
    UNION ALL
    SELECT project_id, rules, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(exits) AS target
          FROM (SELECT *, unnest(frontier) AS package FROM levels) JOIN package_exits USING (rules, package))
    WHERE NOT list_contains(seen, target)
    GROUP BY project_id, rules, hops, seen
)
SELECT project_id, package[1] AS pkg_system, package[2] AS pkg_key, hops,
       package[1] = 'apt' OR known.is_valid IS TRUE AS is_valid
FROM (SELECT *, unnest(frontier) AS package FROM levels) JOIN validate_requests USING (project_id)
LEFT JOIN registry_snapshot AS known ON package = ['pip', known.pkg_key]
WHERE error IS NULL
