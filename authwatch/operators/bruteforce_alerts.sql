-- Brute-force alerts written as a self-join: for each failure r, count the
-- same user's failures p that arrived no later than r (clock, then log_id)
-- and whose event time is at least r's clock minus ten minutes.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), f AS (
    SELECT log_id, user_id, event_time, coalesce(ingest_time, event_time) AS c
    FROM once WHERE status = 'failure'
)
SELECT r.log_id, r.user_id,
       'Brute Force Login Attempt' AS alert_type,
       'high' AS severity,
       'Multiple failed logins detected for user_id=' || CAST(r.user_id AS VARCHAR) AS description,
       r.c AS created_at
FROM f r
JOIN f p
  ON p.user_id = r.user_id
 AND (p.c < r.c OR (p.c = r.c AND p.log_id <= r.log_id))
 AND p.event_time >= r.c - INTERVAL 10 MINUTE
GROUP BY r.log_id, r.user_id, r.c
HAVING count(*) >= 5
