-- Per event date: logins, failures, successes, failure rate (half up, exact).
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
d AS (
    SELECT CAST(event_time AS DATE) AS day, count(*) AS total_logins,
           count(*) FILTER (WHERE status = 'failure') AS failures,
           count(*) FILTER (WHERE status = 'success') AS successes
    FROM once GROUP BY 1
)
SELECT day, total_logins, failures, successes,
       CAST((20000 * failures + total_logins) // (2 * total_logins) AS DOUBLE) / 100 AS failure_rate_percent
FROM d ORDER BY day DESC
