-- The baskets that fit on one line, without their null and empty tokens.
SELECT *
FROM (SELECT basket_id, [token FOR token IN tokens IF token <> ''] AS tokens FROM install_baskets)
WHERE len(tokens) > 0 AND NOT regexp_matches(array_to_string(tokens, ''), '[\r\n]')
