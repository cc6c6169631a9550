-- One row for each frequent set and each basket that holds it.
WITH RECURSIVE found AS (
    SELECT basket, [token] AS itemset
    FROM basket_tokens JOIN frequent_items USING (token)
    WHERE is_frequent
    UNION ALL
    SELECT basket, list_append(found.itemset, token)
    FROM found JOIN basket_tokens USING (basket)
    WHERE token > found.itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY found.itemset, token) >= (SELECT min_count FROM basket_totals)
)
SELECT * FROM found
