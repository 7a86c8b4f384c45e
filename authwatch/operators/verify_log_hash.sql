-- Stored digest compared with the recomputed one; NULL compares false.
SELECT log_id, user_id, log_hash,
       coalesce(log_hash = sha256(CAST(user_id AS VARCHAR) || '|' || ip_address || '|' ||
                strftime(event_time, '%Y-%m-%d %H:%M:%S') || '|' || status), false) AS hash_ok
FROM (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
