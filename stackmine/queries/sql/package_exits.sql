-- For each choice of rules and each package, as [system, key], the packages that its edges lead to, in order.
SELECT rules, [src_system, src_key] AS package, list_sort(list([dst_system, dst_key])) AS exits
FROM (SELECT *, unnest(['all', if(by_resource, 'deps', NULL), if(by_association, 'assoc', NULL)]) AS rules
      FROM dependency_edges)
GROUP BY ALL
