-- The rules that predict one token.
SELECT * FROM mine_rules WHERE len(consequent) = 1
