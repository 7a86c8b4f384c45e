-- The manual scan at every scan_runs time over the logins arrived by then.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
)
SELECT r.run_id, l.user_id, max(l.log_id) AS log_id,
       'Brute Force (Scan)' AS alert_type, 'medium' AS severity,
       'User ' || CAST(l.user_id AS VARCHAR) || ' has multiple failed attempts' AS description,
       r.as_of AS created_at
FROM scan_runs r
JOIN once l
  ON coalesce(l.ingest_time, l.event_time) <= r.as_of
 AND l.event_time >= r.as_of - INTERVAL 10 MINUTE
WHERE l.status = 'failure'
GROUP BY r.run_id, r.as_of, l.user_id
HAVING count(*) >= 5
