-- Broken column rules of each blacklist entry.
SELECT ip_id, list_sort(list_filter([
    CASE WHEN ip_id < 0 OR ip_id > 4294967295 THEN 'ip_id:range' END,
    CASE WHEN ip_address IS NULL THEN 'ip_address:required' END,
    CASE WHEN length(ip_address) > 45 THEN 'ip_address:length' END,
    CASE WHEN length(reason) > 255 THEN 'reason:length' END
], lambda x: x IS NOT NULL)) AS violations
FROM ip_blacklist
