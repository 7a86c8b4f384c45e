-- The manual scan at 2026-03-01 00:00:00.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
)
SELECT max(log_id) AS log_id, user_id,
       'Brute Force (Scan)' AS alert_type, 'medium' AS severity,
       'User ' || CAST(user_id AS VARCHAR) || ' has multiple failed attempts' AS description,
       TIMESTAMP '2026-03-01 00:00:00' AS created_at
FROM once
WHERE status = 'failure' AND event_time >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 10 MINUTE
GROUP BY user_id
HAVING count(*) >= 5
