-- Every stored row of login_feed, unchanged.
SELECT * FROM login_feed
