-- Every confident split of a frequent set.
WITH splits AS (
    SELECT freq, support,
           list_filter(itemset, lambda token, place: (mask >> (place - 1)) & 1 = 0) AS antecedent,
           list_filter(itemset, lambda token, place: (mask >> (place - 1)) & 1 = 1) AS consequent
    FROM (SELECT *, unnest(range(1, (1 << n_items) - 1)) AS mask FROM frequent_itemsets)
)
SELECT antecedent, consequent, splits.freq, splits.support, splits.freq / given.freq AS confidence,
       confidence * (SELECT n_baskets FROM basket_totals) / predicted.freq AS lift
FROM splits
JOIN frequent_itemsets AS given ON given.itemset = antecedent
JOIN frequent_itemsets AS predicted ON predicted.itemset = consequent
WHERE splits.freq * 10 >= given.freq * 7
