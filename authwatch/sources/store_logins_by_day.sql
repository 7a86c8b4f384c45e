-- Day-partitioned store read back: one row per log_id plus its event date.
SELECT *, CAST(event_time AS DATE) AS day
FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
