-- From each package to those it is associated with.
SELECT src_system, src_key, dst_system, dst_key, count(*) AS n_associations
FROM keyed_associations
GROUP BY ALL
