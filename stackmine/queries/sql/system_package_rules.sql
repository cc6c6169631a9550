-- The rules from a pip package to an apt package, among the baskets that use both systems.
WITH mixed AS (
    SELECT * FROM basket_packages
    WHERE pkg_key <> ''
    QUALIFY count(DISTINCT pkg_system) OVER (PARTITION BY basket) = 2
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY pkg_system, pkg_key) AS n_holding FROM mixed
)
SELECT pip.pkg_key AS pip_key, apt.pkg_key AS apt_name, count(*) AS freq, freq / pip.n_holding AS confidence,
       confidence * (SELECT count(DISTINCT basket) FROM mixed) / apt.n_holding AS lift
FROM counted AS pip JOIN counted AS apt USING (basket)
WHERE pip.pkg_system = 'pip' AND apt.pkg_system = 'apt'
GROUP BY pip.pkg_key, apt.pkg_key, pip.n_holding, apt.n_holding
HAVING freq >= 5 AND freq * 10 >= pip.n_holding * 7
