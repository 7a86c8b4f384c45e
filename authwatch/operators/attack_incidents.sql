-- Brute-force alerts per user, cut where the next one comes over ten minutes later.
WITH once AS (
    SELECT *, coalesce(ingest_time, event_time) AS c, lower(ip_address) AS ip
    FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), alerts AS (
    SELECT r.log_id, r.user_id, r.c, r.ip
    FROM once r
    JOIN once p ON p.user_id = r.user_id AND (p.c, p.log_id) <= (r.c, r.log_id) AND p.event_time >= r.c - INTERVAL 10 MINUTE
    WHERE r.status = 'failure' AND p.status = 'failure'
    GROUP BY ALL
    HAVING count(*) >= 5
), cuts AS (
    SELECT *, lag(c) OVER (PARTITION BY user_id ORDER BY c, log_id) AS previous FROM alerts
), numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR c > previous + INTERVAL 10 MINUTE)
              OVER (PARTITION BY user_id ORDER BY c, log_id) AS n
    FROM cuts
), incidents AS (
    SELECT user_id, n, min(c) AS started_at, max(c) AS ended_at, count(*) AS alerts, count(DISTINCT ip) AS addresses
    FROM numbered GROUP BY user_id, n
), breaches AS (
    SELECT i.user_id, i.n, min(s.c) AS breached_at
    FROM incidents i
    JOIN once s ON s.user_id = i.user_id AND s.status = 'success' AND s.c BETWEEN i.started_at AND i.ended_at + INTERVAL 10 MINUTE
    WHERE EXISTS (SELECT 1 FROM numbered a WHERE a.user_id = i.user_id AND a.n = i.n AND a.ip = s.ip)
    GROUP BY i.user_id, i.n
)
SELECT user_id, started_at, ended_at, alerts, addresses, breached_at
FROM incidents LEFT JOIN breaches USING (user_id, n)
