-- Failures that should have raised a brute-force alert but have none stored,
-- numbered after the largest stored alert_id by time and login.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), f AS (
    SELECT log_id, user_id, event_time, coalesce(ingest_time, event_time) AS c
    FROM once WHERE status = 'failure'
), due AS (
    SELECT r.log_id, r.user_id, r.c
    FROM f r JOIN f p
      ON p.user_id = r.user_id AND (p.c, p.log_id) <= (r.c, r.log_id) AND p.event_time >= r.c - INTERVAL 10 MINUTE
    GROUP BY r.log_id, r.user_id, r.c
    HAVING count(*) >= 5
)
SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts) + row_number() OVER (ORDER BY c, log_id) AS alert_id,
       log_id, 'Brute Force Login Attempt' AS alert_type, 'high' AS severity,
       'Multiple failed logins detected for user_id=' || user_id AS description, c AS created_at
FROM due ANTI JOIN (SELECT log_id FROM alerts WHERE alert_type = 'Brute Force Login Attempt') USING (log_id)
