-- The rules that predict several tokens.
SELECT * FROM mine_rules WHERE len(consequent) > 1
