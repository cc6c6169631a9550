-- The packages that strong associations connect, with the name and size of their family.
WITH RECURSIVE strong AS (
    SELECT * FROM keyed_associations SEMI JOIN strong_associations USING (association_id)
), tied AS (
    SELECT src_system, src_key, dst_system, dst_key FROM strong
    UNION
    SELECT dst_system, dst_key, src_system, src_key FROM strong
), reach AS (
    SELECT * FROM tied
    UNION
    SELECT reach.src_system, reach.src_key, tied.dst_system, tied.dst_key
    FROM reach JOIN tied ON tied.src_system = reach.dst_system AND tied.src_key = reach.dst_key
)
SELECT src_system AS pkg_system, src_key AS pkg_key, min(dst_system || ':' || dst_key) AS family_id,
       count(*) AS family_size
FROM reach
GROUP BY src_system, src_key
