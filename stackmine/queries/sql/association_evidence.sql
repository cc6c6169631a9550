-- How many baskets name the source of each association edge, and how many name both its ends.
SELECT src_system, src_key, dst_system, dst_key, count(src.basket) AS n_src, count(dst.basket) AS n_both,
       n_both / nullif(n_src, 0) AS observed_confidence,
       CASE WHEN n_src = 0 THEN 'unseen' WHEN n_both * 10 >= n_src * 7 THEN 'supported' ELSE 'weak' END AS verdict
FROM association_edges
LEFT JOIN basket_packages AS src ON src.pkg_system = src_system AND src.pkg_key = src_key
LEFT JOIN basket_packages AS dst ON dst.pkg_system = dst_system AND dst.pkg_key = dst_key AND dst.basket = src.basket
GROUP BY src_system, src_key, dst_system, dst_key
