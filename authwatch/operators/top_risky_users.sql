-- The user with the most failures, ties to the smaller id.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT user_id, count(*) AS fails FROM once WHERE status = 'failure'
GROUP BY user_id ORDER BY fails DESC, user_id LIMIT 1
