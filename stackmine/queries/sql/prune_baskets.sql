-- Each basket's frequent tokens, most common first.
SELECT basket_id, list(token ORDER BY freq DESC, token DESC) AS tokens
FROM basket_tokens JOIN frequent_items USING (token)
WHERE is_frequent
GROUP BY basket, basket_id
