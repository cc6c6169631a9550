-- The number of baskets that hold each token.
SELECT token, count(*) AS freq, freq / (SELECT n_baskets FROM basket_totals) AS support,
       count(*) >= (SELECT min_count FROM basket_totals) AS is_frequent
FROM basket_tokens
GROUP BY token
