-- Logins of the same user in the ten minutes up to each login, peers included.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT log_id, user_id, event_time, status,
       count(*) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS rolling_fail_10min
FROM once
