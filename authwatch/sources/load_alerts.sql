-- Every stored row of alerts, unchanged.
SELECT * FROM alerts
