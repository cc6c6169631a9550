-- The associations between two different known packages.
SELECT association_id, src.pkg_system AS src_system, src.pkg_key AS src_key,
       dst.pkg_system AS dst_system, dst.pkg_key AS dst_key
FROM associations
JOIN normalize_packages AS src ON src.package_id = src_id
JOIN normalize_packages AS dst ON dst.package_id = dst_id
WHERE src.canonical_id <> dst.canonical_id
