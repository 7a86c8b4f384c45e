-- Rules a raw feed event must meet before it is stored; address and status
-- are checked after trimming white space (space, tab, LF, CR, VT, FF).
WITH f AS (
    SELECT *,
           trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS ip_t,
           lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS status_t
    FROM login_feed
)
SELECT user_id, event_time, ip_address, status, ingest_time, list_sort(list_filter([
    CASE WHEN user_id IS NULL THEN 'user_id:required' END,
    CASE WHEN user_id < 0 OR user_id > 4294967295 THEN 'user_id:range' END,
    CASE WHEN event_time IS NULL THEN 'event_time:required' END,
    CASE WHEN ip_address IS NULL OR ip_t = '' THEN 'ip_address:required' END,
    CASE WHEN length(ip_t) > 45 THEN 'ip_address:length' END,
    CASE WHEN status IS NULL THEN 'status:required' END,
    CASE WHEN status_t NOT IN ('success', 'failure') THEN 'status:enum' END
], lambda x: x IS NOT NULL)) AS violations
FROM f
