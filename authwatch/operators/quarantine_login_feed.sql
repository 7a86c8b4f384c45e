-- Distinct feed rows refused by ingest, with the codes of the broken rules.
WITH f AS (
    SELECT DISTINCT * FROM login_feed
), c AS (
    SELECT f.*,
           trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS ip_t,
           lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS status_t,
           EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id) AS known
    FROM f
), r AS (
    SELECT user_id, event_time, ip_address, status, ingest_time, list_sort(list_filter([
        CASE WHEN user_id IS NULL THEN 'user_id_missing' END,
        CASE WHEN user_id < 0 OR user_id > 4294967295 THEN 'user_id_range' END,
        CASE WHEN user_id BETWEEN 0 AND 4294967295 AND NOT known THEN 'user_unknown' END,
        CASE WHEN event_time IS NULL THEN 'event_time_missing' END,
        CASE WHEN ip_address IS NULL OR ip_t = '' THEN 'ip_missing' END,
        CASE WHEN length(ip_t) > 45 THEN 'ip_length' END,
        CASE WHEN status_t IS NULL OR status_t NOT IN ('success', 'failure') THEN 'status_invalid' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM c
)
SELECT * FROM r WHERE len(reasons) > 0
