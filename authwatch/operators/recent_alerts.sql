-- The ten newest alerts, NULL times last, ties by id descending.
SELECT alert_id, alert_type, severity, created_at FROM alerts
ORDER BY created_at DESC NULLS LAST, alert_id DESC LIMIT 10
