-- From each package to the providers of the modules that it needs.
SELECT src.pkg_system AS src_system, src.pkg_key AS src_key, dst.pkg_system AS dst_system, dst.pkg_key AS dst_key,
       count(*) AS n_resources
FROM package_links AS src JOIN package_links AS dst USING (resource_name)
WHERE src.link_type = 'needs' AND dst.link_type = 'provides' AND (src_system, src_key) <> (dst_system, dst_key)
GROUP BY ALL
