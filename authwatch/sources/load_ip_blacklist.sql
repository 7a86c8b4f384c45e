-- Every stored row of ip_blacklist, unchanged.
SELECT * FROM ip_blacklist
