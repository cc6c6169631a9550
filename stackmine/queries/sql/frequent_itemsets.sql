-- Every frequent set with its count.
SELECT itemset, len(itemset)::INT AS n_items, count(*) AS freq, freq / (SELECT n_baskets FROM basket_totals) AS support
FROM itemset_occurrences
GROUP BY itemset
