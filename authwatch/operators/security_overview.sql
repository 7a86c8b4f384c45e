-- Each login (once per log_id) of a known user with each of its alerts.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT l.log_id, u.username, l.ip_address, l.event_time, l.status,
       a.alert_type, a.severity, a.created_at AS alert_time
FROM once l
JOIN users u ON u.user_id = l.user_id
LEFT JOIN alerts a ON a.log_id = l.log_id
ORDER BY l.event_time DESC, l.log_id DESC, a.created_at DESC NULLS LAST,
         a.alert_type ASC NULLS LAST, a.severity ASC NULLS LAST
