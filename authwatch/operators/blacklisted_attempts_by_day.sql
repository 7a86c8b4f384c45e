WITH once AS (
    SELECT DISTINCT ON (log_id) * FROM logins
),
listed AS (
    SELECT lower(ip_address) AS ip, min(date_added) AS since FROM ip_blacklist GROUP BY 1
)
SELECT
    CAST(event_time AS DATE) AS day,
    count(*) FILTER (WHERE status = 'failure' AND ip IS NOT NULL) AS attempts,
    count(*) FILTER (WHERE status = 'failure' AND event_time >= since) AS attempts_after_listing
FROM once LEFT JOIN listed ON lower(ip_address) = ip
GROUP BY 1
