-- The rules from one token to another.
SELECT antecedent[1] AS antecedent, consequent[1] AS consequent, freq, confidence, lift
FROM association_rules
WHERE len(association_rules.antecedent) = 1
