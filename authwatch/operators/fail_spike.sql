-- Frame of each login and the 50 logins of its user before it.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
w AS (
    SELECT log_id, user_id, event_time, status,
           count(*) OVER fr AS n,
           sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) OVER fr AS f
    FROM once
    WINDOW fr AS (PARTITION BY user_id ORDER BY event_time, log_id ROWS 50 PRECEDING)
)
SELECT log_id, user_id, event_time, status, n AS fail_count_window,
       CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 10000 AS avg_fail_rate
FROM w
