"""Declared schemas of the login-security tables.

Timestamps carry no zone (TIMESTAMP_NTZ).  Unsigned integer keys are held as
BIGINT and range-checked by the validators in ``operators.integrity``.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("password_hash", StringType()),
)

LOGINS = _struct(
    ("log_id", LongType()),
    ("user_id", LongType()),
    ("event_time", TimestampNTZType()),
    ("ip_address", StringType()),
    ("status", StringType()),
    ("processed", ByteType()),
    ("log_hash", StringType()),
    ("ingest_time", TimestampNTZType()),
)

ALERTS = _struct(
    ("alert_id", LongType()),
    ("log_id", LongType()),
    ("alert_type", StringType()),
    ("severity", StringType()),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
)

IP_BLACKLIST = _struct(
    ("ip_id", LongType()),
    ("ip_address", StringType()),
    ("reason", StringType()),
    ("date_added", TimestampNTZType()),
)

LOGIN_FEED = _struct(
    ("user_id", LongType()),
    ("event_time", TimestampNTZType()),
    ("ip_address", StringType()),
    ("status", StringType()),
    ("ingest_time", TimestampNTZType()),
)

USER_SIGNUPS = _struct(
    ("signup_id", LongType()),
    ("username", StringType()),
    ("password_hash", StringType()),
    ("requested_at", TimestampNTZType()),
)

KEY_REQUESTS = _struct(
    ("request_id", LongType()),
    ("action", StringType()),
    ("user_id", LongType()),
    ("new_user_id", LongType()),
    ("log_id", LongType()),
    ("new_log_id", LongType()),
    ("requested_at", TimestampNTZType()),
)

SCAN_RUNS = _struct(
    ("run_id", LongType()),
    ("as_of", TimestampNTZType()),
)

QUARANTINE = StructType([*LOGIN_FEED.fields, StructField("reasons", ArrayType(StringType()), True)])

CASCADE_ALERTS = _struct(
    ("user_id", LongType()),
    ("ip_address", StringType()),
    ("event_time", TimestampNTZType()),
    ("ingest_time", TimestampNTZType()),
    ("log_id", LongType()),
    ("alert_type", StringType()),
    ("severity", StringType()),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
    ("alert_id", LongType()),
)

SEEN_FEED = _struct(
    ("ingest_time", TimestampNTZType()),
    ("row_hash", LongType()),
)

SUMMARY_LOGINS = _struct(
    ("user_id", LongType()),
    ("ip_address", StringType()),
    ("logins", LongType()),
    ("failures", LongType()),
)

SUMMARY_ALERTS = _struct(("alerts", LongType()))

STREAM_LISTINGS = _struct(
    ("ip_address", StringType()),
    ("reason", StringType()),
    ("date_added", TimestampNTZType()),
)

REFUSED_DELETES = _struct(
    ("request_id", LongType()),
    ("user_id", LongType()),
    ("remaining_logins", LongType()),
)

SKIPPED_REKEYS = _struct(
    ("request_id", LongType()),
    ("action", StringType()),
    ("reason", StringType()),
)

REQUEST_OUTCOMES = _struct(
    ("request_id", LongType()),
    ("action", StringType()),
    ("outcome", StringType()),
    ("rows_changed", LongType()),
)

SIGNUPS_ACCEPTED = _struct(
    ("signup_id", LongType()),
    ("user_id", LongType()),
    ("username", StringType()),
    ("password_hash", StringType()),
)

SIGNUPS_REFUSED = _struct(
    ("signup_id", LongType()),
    ("username", StringType()),
    ("reason", StringType()),
)

TABLES = {
    "users": USERS,
    "logins": LOGINS,
    "alerts": ALERTS,
    "ip_blacklist": IP_BLACKLIST,
    "login_feed": LOGIN_FEED,
    "user_signups": USER_SIGNUPS,
    "key_requests": KEY_REQUESTS,
    "scan_runs": SCAN_RUNS,
    "quarantine": QUARANTINE,
    "cascade_alerts": CASCADE_ALERTS,
    "seen_feed": SEEN_FEED,
    "stream_listings": STREAM_LISTINGS,
    "summary_logins": SUMMARY_LOGINS,
    "summary_alerts": SUMMARY_ALERTS,
    "refused_deletes": REFUSED_DELETES,
    "skipped_rekeys": SKIPPED_REKEYS,
    "request_outcomes": REQUEST_OUTCOMES,
    "signups_accepted": SIGNUPS_ACCEPTED,
    "signups_refused": SIGNUPS_REFUSED,
}

# Rows that a migration refuses, whole and with the reasons.
for _name in ("users", "logins", "alerts", "ip_blacklist"):
    TABLES[f"refused_{_name}"] = StructType([*TABLES[_name].fields, StructField("reasons", ArrayType(StringType()), True)])

# Largest values of the unsigned key columns.
UINT32_MAX = 4294967295
INT64_MAX = 9223372036854775807

# Fixed texts of the detection rules.
BRUTE_FORCE_TYPE = "Brute Force Login Attempt"
SCAN_TYPE = "Brute Force (Scan)"
BRUTE_FORCE_DESCRIPTION = "Multiple failed logins detected for user_id="
BLACKLIST_REASON = "Repeated brute force attacks"
