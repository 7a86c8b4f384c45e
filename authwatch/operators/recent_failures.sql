-- Failures dated at or after 2026-02-28 23:50:00, one row per log_id.
SELECT * FROM logins
WHERE status = 'failure' AND event_time >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY log_id) = 1
