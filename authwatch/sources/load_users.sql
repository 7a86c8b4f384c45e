-- Every stored row of users, unchanged.
SELECT * FROM users
