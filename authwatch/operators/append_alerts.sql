-- Stored alerts plus brute-force alerts over the history (self-join form),
-- created at 2026-03-01 00:00:00, numbered after the largest alert_id by log_id.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), f AS (
    SELECT log_id, user_id, event_time, coalesce(ingest_time, event_time) AS c
    FROM once WHERE status = 'failure'
), fresh AS (
    SELECT r.log_id, r.user_id
    FROM f r JOIN f p
      ON p.user_id = r.user_id
     AND (p.c < r.c OR (p.c = r.c AND p.log_id <= r.log_id))
     AND p.event_time >= r.c - INTERVAL 10 MINUTE
    GROUP BY r.log_id, r.user_id
    HAVING count(*) >= 5
)
SELECT alert_id, log_id, alert_type, severity, description, created_at FROM alerts
UNION ALL
SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts) + row_number() OVER (ORDER BY log_id) AS alert_id,
       log_id, 'Brute Force Login Attempt' AS alert_type, 'high' AS severity,
       'Multiple failed logins detected for user_id=' || CAST(user_id AS VARCHAR) AS description,
       TIMESTAMP '2026-03-01 00:00:00' AS created_at
FROM fresh
