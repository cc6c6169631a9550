-- The frequent sets that no superset matches in count.
WITH subsets AS (
    SELECT [other FOR other IN itemset IF other <> token] AS subset, max(freq) AS superset_freq
    FROM (SELECT itemset, freq, unnest(itemset) AS token FROM frequent_itemsets)
    GROUP BY subset
)
SELECT itemset, freq, superset_freq IS NULL AS is_maximal
FROM frequent_itemsets LEFT JOIN subsets ON itemset = subset
WHERE superset_freq IS DISTINCT FROM freq
