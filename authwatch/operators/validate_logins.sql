-- Broken column rules of each login, as sorted column:rule codes.
SELECT log_id, list_sort(list_filter([
    CASE WHEN log_id < 0 OR log_id > 9223372036854775807 THEN 'log_id:range' END,
    CASE WHEN user_id IS NULL THEN 'user_id:required' END,
    CASE WHEN user_id < 0 OR user_id > 4294967295 THEN 'user_id:range' END,
    CASE WHEN event_time IS NULL THEN 'event_time:required' END,
    CASE WHEN ip_address IS NULL THEN 'ip_address:required' END,
    CASE WHEN length(ip_address) > 45 THEN 'ip_address:length' END,
    CASE WHEN status IS NULL THEN 'status:required' END,
    CASE WHEN status NOT IN ('success', 'failure') THEN 'status:enum' END,
    CASE WHEN length(log_hash) > 128 THEN 'log_hash:length' END
], lambda x: x IS NOT NULL)) AS violations
FROM (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
