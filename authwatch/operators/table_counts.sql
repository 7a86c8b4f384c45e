-- Distinct logins, alert rows and user rows.
SELECT (SELECT count(DISTINCT log_id) FROM logins) AS total_logs,
       (SELECT count(*) FROM alerts) AS total_alerts,
       (SELECT count(*) FROM users) AS total_users
