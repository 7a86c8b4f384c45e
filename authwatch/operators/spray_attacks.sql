-- For each failure, the accounts that its address failed on in the ten minutes up to it.
WITH f AS (
    SELECT DISTINCT lower(ip_address) AS ip_address, user_id, event_time FROM logins WHERE status = 'failure'
), counted AS (
    SELECT r.ip_address, r.event_time, count(DISTINCT p.user_id) AS users
    FROM (SELECT DISTINCT ip_address, event_time FROM f) r
    JOIN f p ON p.ip_address = r.ip_address AND p.event_time BETWEEN r.event_time - INTERVAL 10 MINUTE AND r.event_time
    GROUP BY r.ip_address, r.event_time
)
SELECT ip_address, min(event_time) FILTER (users >= 5) AS first_at, max(users) AS most_users
FROM counted
GROUP BY ip_address
HAVING max(users) >= 5
