-- Every login once, flagged when its lower-cased address is listed.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT log_id, user_id, event_time, ip_address, status,
       EXISTS (SELECT 1 FROM ip_blacklist b WHERE lower(b.ip_address) = lower(l.ip_address)) AS is_blacklisted
FROM once l
