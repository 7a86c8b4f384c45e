-- Lower-cased addresses listed more than once.
SELECT lower(ip_address) AS ip_address, count(*) AS n
FROM ip_blacklist GROUP BY lower(ip_address) HAVING count(*) > 1
