-- Broken column rules of each alert.
SELECT alert_id, list_sort(list_filter([
    CASE WHEN alert_id < 0 OR alert_id > 9223372036854775807 THEN 'alert_id:range' END,
    CASE WHEN log_id < 0 OR log_id > 9223372036854775807 THEN 'log_id:range' END,
    CASE WHEN alert_type IS NULL THEN 'alert_type:required' END,
    CASE WHEN length(alert_type) > 50 THEN 'alert_type:length' END,
    CASE WHEN severity NOT IN ('low', 'medium', 'high') THEN 'severity:enum' END
], lambda x: x IS NOT NULL)) AS violations
FROM alerts
