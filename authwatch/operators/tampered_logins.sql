-- Logins whose present digest differs from the recomputed one.
SELECT * FROM (
    SELECT log_id, user_id, ip_address, event_time, status, log_hash,
           sha256(CAST(user_id AS VARCHAR) || '|' || ip_address || '|' ||
                  strftime(event_time, '%Y-%m-%d %H:%M:%S') || '|' || status) AS expected_hash
    FROM (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
    WHERE log_hash IS NOT NULL
) WHERE log_hash <> expected_hash
