-- Accepted, normalised feed rows (exact repeats once) flagged when some
-- lower-cased blacklist address equals their address.
WITH f AS (
    SELECT DISTINCT * FROM login_feed
), n AS (
    SELECT user_id, event_time, ingest_time,
           lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS ip,
           lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS st
    FROM f
), ok AS (
    SELECT * FROM n
    WHERE user_id BETWEEN 0 AND 4294967295
      AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = n.user_id)
      AND event_time IS NOT NULL
      AND ip IS NOT NULL AND ip <> '' AND length(ip) <= 45
      AND st IN ('success', 'failure')
)
SELECT user_id,
       CAST(time_bucket(INTERVAL 1 SECOND, event_time + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS event_time,
       ip AS ip_address, st AS status, ingest_time,
       EXISTS (SELECT 1 FROM ip_blacklist b WHERE lower(b.ip_address) = ok.ip) AS is_blacklisted
FROM ok
