-- Each row of the basket log that has a token, as a numbered set.
SELECT row_number() OVER () AS basket, basket_id, logged_at, list_sort(list_distinct(tokens)) AS itemset
FROM install_baskets
WHERE len(list_distinct(tokens)) > 0
