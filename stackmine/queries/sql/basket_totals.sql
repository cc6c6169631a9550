-- The number of baskets, and the count from which a set is frequent.
SELECT count(*) AS n_baskets, greatest(5, (count(*) + 499) // 500) AS min_count
FROM basket_sets
