-- Logins whose user is not in users, one row per log_id.
SELECT DISTINCT l.log_id, l.user_id
FROM logins l
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id)
