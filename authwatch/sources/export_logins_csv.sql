-- CSV export read back: one record per log_id, time as text.
SELECT log_id, user_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, ip_address, status
FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
