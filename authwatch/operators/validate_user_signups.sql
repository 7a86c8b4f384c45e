-- Column rules of the users table applied to each sign-up request.
SELECT signup_id, list_sort(list_filter([
    CASE WHEN username IS NULL THEN 'username:required' END,
    CASE WHEN length(username) > 50 THEN 'username:length' END,
    CASE WHEN password_hash IS NULL THEN 'password_hash:required' END,
    CASE WHEN length(password_hash) > 255 THEN 'password_hash:length' END
], lambda x: x IS NOT NULL)) AS violations
FROM user_signups
