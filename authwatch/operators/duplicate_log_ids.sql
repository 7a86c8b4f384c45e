-- Login ids stored on more than one row.
SELECT log_id, count(*) AS n FROM logins GROUP BY log_id HAVING count(*) > 1
