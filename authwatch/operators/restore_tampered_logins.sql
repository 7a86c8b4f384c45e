-- For each tampered login, the one status or address of the same user that
-- gives the stored digest again.
WITH once AS (
    SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1
), tampered AS (
    SELECT *, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS dated FROM once
    WHERE log_hash <> sha256(concat_ws('|', user_id, ip_address, strftime(event_time, '%Y-%m-%d %H:%M:%S'), status))
), fitting AS (
    SELECT log_id, 'status' AS changed, s AS original
    FROM tampered, (VALUES ('success'), ('failure')) AS v(s)
    WHERE log_hash = sha256(concat_ws('|', user_id, ip_address, dated, s))
    UNION
    SELECT t.log_id, 'ip_address', o.ip_address
    FROM tampered t JOIN once o ON t.user_id = o.user_id AND t.log_id <> o.log_id
    WHERE t.log_hash = sha256(concat_ws('|', t.user_id, o.ip_address, t.dated, t.status))
)
SELECT log_id, changed, original FROM tampered LEFT JOIN fitting USING (log_id)
