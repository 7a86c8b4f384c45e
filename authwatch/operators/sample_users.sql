-- One account picked by the MD5 of '0:' and its id.
SELECT user_id, username FROM users
ORDER BY md5('0:' || CAST(user_id AS VARCHAR)), user_id LIMIT 1
