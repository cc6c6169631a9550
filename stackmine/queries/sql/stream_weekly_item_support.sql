-- The number and share of each week's baskets that hold a token.
WITH weekly AS (
    SELECT date_trunc('week', logged_at AT TIME ZONE 'UTC')::DATE AS week_start, token,
           count(DISTINCT basket) OVER (PARTITION BY week_start) AS n_baskets
    FROM basket_tokens
)
SELECT week_start, token, count(*) AS freq, freq / n_baskets AS support
FROM weekly
GROUP BY week_start, token, n_baskets
