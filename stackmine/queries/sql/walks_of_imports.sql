-- The step at which a project's depth-first walk finishes each package, with its name in pip's registry.
-- A walk takes the first entry of its agenda. A new package puts its exits there, and then itself as finished.
WITH RECURSIVE walks AS (
    SELECT project_id, rules, 0 AS step, []::VARCHAR[][] AS seen,
           list_sort(list({'package': package, 'root': package, 'is_finished': false})) AS agenda
    FROM roots_of_imports GROUP BY ALL
    UNION ALL
    SELECT project_id, rules, step + 1, if(is_new, seen || [package], seen),
           if(is_new, [{'package': target, 'root': root, 'is_finished': false} FOR target IN coalesce(exits, [])]
                      || [{'package': package, 'root': root, 'is_finished': true}], []) || agenda[2:]
    FROM (SELECT *, agenda[1].package AS package, agenda[1].root AS root,
                 NOT list_contains(seen, agenda[1].package) AS is_new
          FROM walks WHERE len(agenda) > 0)
    LEFT JOIN package_exits USING (rules, package)
)
SELECT project_id, step, agenda[1].package AS package, agenda[1].root AS root, registry_name
FROM walks LEFT JOIN registry_snapshot ON agenda[1].package = ['pip', pkg_key] AND is_valid
WHERE agenda[1].is_finished
