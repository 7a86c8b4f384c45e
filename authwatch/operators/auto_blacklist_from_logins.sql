-- Brute-force alerts raised from the logins (self-join form), then the
-- addresses gathering three of them within thirty minutes.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), f AS (
    SELECT log_id, user_id, event_time, lower(ip_address) AS ip,
           coalesce(ingest_time, event_time) AS c
    FROM once WHERE status = 'failure'
), alerted AS (
    SELECT r.log_id, r.ip, r.c AS created_at
    FROM f r JOIN f p
      ON p.user_id = r.user_id
     AND (p.c < r.c OR (p.c = r.c AND p.log_id <= r.log_id))
     AND p.event_time >= r.c - INTERVAL 10 MINUTE
    GROUP BY r.log_id, r.ip, r.c
    HAVING count(*) >= 5
), q AS (
    SELECT e.ip, e.created_at
    FROM alerted e JOIN alerted p
      ON p.ip = e.ip
     AND (p.created_at < e.created_at OR (p.created_at = e.created_at AND p.log_id <= e.log_id))
     AND p.created_at >= e.created_at - INTERVAL 30 MINUTE
    GROUP BY e.log_id, e.ip, e.created_at
    HAVING count(*) >= 3
)
SELECT ip AS ip_address, 'Repeated brute force attacks' AS reason, min(created_at) AS date_added
FROM q GROUP BY ip
