-- Every stored row of logins, unchanged.
SELECT * FROM logins
