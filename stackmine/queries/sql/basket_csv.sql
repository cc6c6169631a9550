-- The baskets as CSV lines, with fields quoted only where they must be.
SELECT basket_id, tokens, basket_id || ',' || array_to_string(
    [if(regexp_matches(token, '[,"]'), '"' || replace(token, '"', '""') || '"', token) FOR token IN tokens], ','
) AS line_text
FROM writable_baskets
