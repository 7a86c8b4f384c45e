-- Addresses with three counted brute-force alerts within thirty minutes,
-- written as a self-join over the alerts joined to their logins.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), e AS (
    SELECT a.alert_id, a.created_at, lower(l.ip_address) AS ip
    FROM alerts a JOIN once l ON a.log_id = l.log_id
    WHERE a.alert_type = 'Brute Force Login Attempt' AND a.created_at IS NOT NULL
), q AS (
    SELECT e.ip, e.created_at
    FROM e JOIN e p
      ON p.ip = e.ip
     AND (p.created_at < e.created_at OR (p.created_at = e.created_at AND p.alert_id <= e.alert_id))
     AND p.created_at >= e.created_at - INTERVAL 30 MINUTE
    GROUP BY e.alert_id, e.ip, e.created_at
    HAVING count(*) >= 3
)
SELECT ip AS ip_address, 'Repeated brute force attacks' AS reason, min(created_at) AS date_added
FROM q GROUP BY ip
