-- One row per basket and distinct token.
SELECT basket, basket_id, logged_at, unnest(itemset) AS token
FROM basket_sets
