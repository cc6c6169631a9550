-- The baskets as space-separated lines.
SELECT basket_id, tokens, basket_id || ' ' || array_to_string(tokens, ' ') AS line_text
FROM writable_baskets
WHERE NOT regexp_matches(array_to_string(tokens, ''), '[ \t]')
