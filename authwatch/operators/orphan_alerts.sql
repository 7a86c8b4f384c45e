-- Alerts pointing at a login that does not exist.
SELECT a.alert_id, a.log_id
FROM alerts a
WHERE a.log_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM logins l WHERE l.log_id = a.log_id)
