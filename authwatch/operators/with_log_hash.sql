-- Integrity digest of every login, one row per log_id.
SELECT log_id,
       sha256(CAST(user_id AS VARCHAR) || '|' || ip_address || '|' ||
              strftime(event_time, '%Y-%m-%d %H:%M:%S') || '|' || status) AS log_hash
FROM (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
