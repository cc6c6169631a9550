-- The packages that reach each other, with the name and size of their group.
WITH RECURSIVE reach AS (
    SELECT src_system, src_key, dst_system, dst_key FROM dependency_edges
    UNION
    SELECT reach.src_system, reach.src_key, edge.dst_system, edge.dst_key
    FROM reach JOIN dependency_edges AS edge ON edge.src_system = reach.dst_system AND edge.src_key = reach.dst_key
)
SELECT src_system AS pkg_system, src_key AS pkg_key, min(dst_system || ':' || dst_key) AS cycle_id,
       count(*) AS cycle_size
FROM (SELECT * FROM reach INTERSECT SELECT dst_system, dst_key, src_system, src_key FROM reach)
GROUP BY src_system, src_key
