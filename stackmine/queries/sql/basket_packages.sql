-- The distinct apt and pip packages that each basket names.
SELECT DISTINCT basket, token[:3] AS pkg_system,
       if(pkg_system = 'pip', replace(lower(split_part(token[5:], '[', 1)), '_', '-'), token[5:]) AS pkg_key
FROM basket_tokens
WHERE token[:4] IN ('apt_', 'pip_') AND token[:8] NOT IN ('pip_req_', 'pip_vcs_')
