-- Each alert with a known login and that login's stored address.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT a.alert_id, a.log_id, a.alert_type, a.created_at, l.ip_address
FROM alerts a JOIN once l ON l.log_id = a.log_id
