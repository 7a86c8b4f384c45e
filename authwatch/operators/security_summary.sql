-- Console summary: totals, riskiest user and worst address by failures.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
f AS (SELECT * FROM once WHERE status = 'failure')
SELECT (SELECT count(DISTINCT log_id) FROM logins) AS total_logs,
       (SELECT count(*) FROM alerts) AS total_alerts,
       coalesce((SELECT 'User ' || CAST(user_id AS VARCHAR) FROM f GROUP BY user_id
                 ORDER BY count(*) DESC, user_id LIMIT 1), 'N/A') AS top_risky_user,
       coalesce((SELECT lower(ip_address) FROM f GROUP BY lower(ip_address)
                 ORDER BY count(*) DESC, lower(ip_address) LIMIT 1), 'N/A') AS top_bad_ip
