-- Both kinds of edge, with the origin of each.
SELECT src_system, src_key, dst_system, dst_key,
       n_resources IS NOT NULL AS by_resource, n_associations IS NOT NULL AS by_association
FROM resource_edges FULL JOIN association_edges USING (src_system, src_key, dst_system, dst_key)
