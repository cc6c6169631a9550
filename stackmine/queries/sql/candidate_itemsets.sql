-- The unions of two frequent sets that differ only in their last token.
WITH merged AS (
    SELECT list_append(low.itemset, high.itemset[-1]) AS itemset
    FROM frequent_itemsets AS low
    JOIN frequent_itemsets AS high ON array_pop_back(low.itemset) = array_pop_back(high.itemset)
    WHERE low.itemset[-1] < high.itemset[-1]
)
SELECT itemset, len(itemset)::INT AS n_items, freq IS NOT NULL AS is_frequent
FROM merged LEFT JOIN frequent_itemsets USING (itemset)
