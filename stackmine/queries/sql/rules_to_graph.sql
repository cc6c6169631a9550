-- The rules from one package to another.
SELECT antecedent[:3] AS src_system, antecedent[5:] AS src_name,
       consequent[:3] AS dst_system, consequent[5:] AS dst_name, confidence, lift
FROM stream_pair_rules
WHERE list_bool_and([
    regexp_matches(token, '(?s)^(apt|pip)_.') AND token[:8] NOT IN ('pip_req_', 'pip_vcs_')
    FOR token IN [antecedent, consequent]
])
