-- Each distinct set with its number of baskets.
SELECT itemset, count(*) AS weight
FROM basket_sets
GROUP BY itemset
