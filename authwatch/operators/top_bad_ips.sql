-- The lower-cased address with the most failures, ties to the smaller one.
WITH once AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT lower(ip_address) AS ip_address, count(*) AS cnt FROM once WHERE status = 'failure'
GROUP BY 1 ORDER BY cnt DESC, ip_address LIMIT 1
