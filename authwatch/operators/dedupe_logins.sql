-- Stored logins, one row per log_id.
SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
