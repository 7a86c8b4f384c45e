-- Logins (once per log_id) whose lower-cased address is listed.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT * FROM once l
WHERE EXISTS (SELECT 1 FROM ip_blacklist b WHERE lower(b.ip_address) = lower(l.ip_address))
