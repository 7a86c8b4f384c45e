-- Event-clock brute-force alerts as a self-join: a failure alerts when at
-- least five of its user's failures up to it, in (event_time, log_id) order,
-- lie in the ten minutes before its event time.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), f AS (
    SELECT log_id, user_id, event_time FROM once WHERE status = 'failure'
)
SELECT r.log_id, r.user_id,
       'Brute Force Login Attempt' AS alert_type,
       'high' AS severity,
       'Multiple failed logins detected for user_id=' || CAST(r.user_id AS VARCHAR) AS description,
       r.event_time AS created_at
FROM f r
JOIN f p
  ON p.user_id = r.user_id
 AND (p.event_time < r.event_time OR (p.event_time = r.event_time AND p.log_id <= r.log_id))
 AND p.event_time >= r.event_time - INTERVAL 10 MINUTE
GROUP BY r.log_id, r.user_id, r.event_time
HAVING count(*) >= 5
