-- Every blacklist entry as stored.
SELECT ip_address, reason, date_added FROM ip_blacklist
