"""Integrity digests, column rules, key checks and orphan checks.

The digest is the lower-case hex SHA-256 of
``user_id|ip_address|event_time|status`` with the time written
``yyyy-MM-dd HH:mm:ss``.  It omits ``log_id`` and has no key, so it reveals
a careless edit, not a deleted row or an attacker who rehashes.

Column rules report, per row, an ascending array of ``column:rule`` codes
where rule is ``required`` (NULL), ``enum`` (outside the allowed set),
``length`` (more code points than allowed) or ``range`` (integer outside
the allowed range).  An empty array means the row is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import around_address, log_digest, lower_ip, strip_space
from authwatch.operators.shared import logins_once
from authwatch.schemas import INT64_MAX, UINT32_MAX
from authwatch.workspace import settle

# Collation under which usernames are compared: Unicode, case- and
# accent-insensitive (composed and decomposed forms are equal, white space
# counts).
NAME_COLLATION = "UNICODE_CI_AI"

# Parts of a user's addresses, by use, after which the search for a changed
# address stops to leave out the logins that are settled.
MOST_USED = (0.05, 0.2, 0.5)


def name_key(col: str = "username") -> Column:
    """Username under the case- and accent-insensitive collation."""
    return F.collate(F.col(col), NAME_COLLATION)


def with_log_hash(logins: DataFrame) -> DataFrame:
    """``log_id, log_hash`` with the digest recomputed for every login."""
    return logins_once(logins).select("log_id", log_digest().alias("log_hash"))


def verify_log_hash(logins: DataFrame) -> DataFrame:
    """``log_id, user_id, log_hash, hash_ok``: whether the stored digest
    equals the recomputed one; a NULL digest is not OK."""
    return logins_once(logins).select(
        "log_id",
        "user_id",
        "log_hash",
        F.coalesce(F.col("log_hash") == log_digest(), F.lit(False)).alias("hash_ok"),
    )


def tampered_logins(logins: DataFrame) -> DataFrame:
    """Logins whose stored digest is present but no longer matches."""
    once = logins_once(logins).filter(F.col("log_hash").isNotNull())
    return (
        once.select(
            "log_id", "user_id", "ip_address", "event_time", "status", "log_hash",
            log_digest().alias("expected_hash"),
        )
        .filter(F.col("log_hash") != F.col("expected_hash"))
    )


def _fitting_addresses(unexplained: DataFrame, addresses: DataFrame, per_share: int) -> DataFrame:
    """``log_id, _ip``: the address of its user that gives a login's digest."""
    shares = addresses.groupBy("user_id").agg(F.ceil(F.count("*") / per_share).alias("_shares"))
    tries = unexplained.join(shares, "user_id").withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    held = addresses.join(shares, "user_id").select("user_id", "_ip", F.pmod(F.xxhash64("_ip"), "_shares").alias("_share"))
    fits = F.sha2(F.concat("_before", "_ip", "_after"), 256) == F.col("log_hash")
    # Few bytes make many tries: with a fixed number of partitions Spark does not put the small ones together.
    tasks = int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = (tasks, "user_id", "_share")
    return tries.repartition(*by).join(held.repartition(*by), ["user_id", "_share"]).filter(fits).select("log_id", "_ip")


def original_values(logins: DataFrame, addresses_per_share: int = 2048) -> DataFrame:
    """What was changed in each tampered login: ``log_id, changed, original``.

    One changed value is looked for: ``status``, or an ``ip_address`` that
    another login of the same user holds.  It is the one with which the digest
    equals the stored one; both columns are NULL where there is none.

    A digest cannot be searched backwards, so each address of the user has to be
    tried.  Only logins that no status explains take part.  Addresses that the
    user has used most are tried first, and a login whose address is found leaves
    the search.  A user's addresses are cut into shares, so that a user with many
    is spread over tasks.
    """
    statuses = [F.when(log_digest(status=F.lit(s)) == F.col("log_hash"), F.lit(s)) for s in ("success", "failure")]
    tampered = settle(tampered_logins(logins).withColumn("_status", F.coalesce(*statuses)), "tampered-logins")
    before, after = around_address()
    # The text around the address is written once per login, not once per try.
    unexplained = settle(
        tampered.filter(F.col("_status").isNull()).select("log_id", "user_id", before.alias("_before"), after.alias("_after"), "log_hash"),
        "unexplained-logins",
    )
    uses = settle(
        logins.join(unexplained.select("user_id").dropDuplicates(), "user_id", "left_semi")
        .groupBy("user_id", F.col("ip_address").alias("_ip")).agg(F.count("*").alias("_uses")),
        "user-addresses",
    )
    limits = uses.groupBy("user_id").agg(F.percentile_approx("_uses", [1 - part for part in MOST_USED]).alias("_limits"))
    turn = F.size(F.filter("_limits", lambda limit: F.col("_uses") < limit))
    addresses = settle(uses.join(limits, "user_id").select("user_id", "_ip", turn.alias("_turn")), "address-turns")
    fitting = unexplained.select("log_id", F.col("log_hash").alias("_ip")).limit(0)
    for n in range(len(MOST_USED) + 1):
        left = unexplained.join(fitting, "log_id", "left_anti")
        found = _fitting_addresses(left, addresses.filter(F.col("_turn") == n), addresses_per_share)
        fitting = fitting.unionByName(settle(found, "fitting-addresses"))
    return tampered.join(fitting, "log_id", "left").select(
        "log_id",
        F.when(F.col("_status").isNotNull(), F.lit("status")).when(F.col("_ip").isNotNull(), F.lit("ip_address")).alias("changed"),
        F.coalesce("_status", "_ip").alias("original"),
    )


def restore_logins(logins: DataFrame, originals: DataFrame) -> DataFrame:
    """The logins with the values of ``original_values`` put back, all else unchanged."""
    found = originals.filter(F.col("changed").isNotNull()).select("log_id", "changed", "original")
    put_back = {c: F.when(F.col("changed") == c, F.col("original")).otherwise(F.col(c)) for c in ("status", "ip_address")}
    return logins.join(found, "log_id", "left").withColumns(put_back).select(*logins.columns)


def dedupe_logins(logins: DataFrame) -> DataFrame:
    """Stored logins, one row per log_id."""
    return logins_once(logins)


# --- column rules ---------------------------------------------------------


def required(col: str, value: Column | None = None) -> Column:
    v = F.col(col) if value is None else value
    return F.when(v.isNull(), F.lit(f"{col}:required"))


def in_range(col: str, low: int, high: int) -> Column:
    v = F.col(col)
    return F.when((v < low) | (v > high), F.lit(f"{col}:range"))


def max_length(col: str, n: int, value: Column | None = None) -> Column:
    v = F.col(col) if value is None else value
    return F.when(F.char_length(v) > n, F.lit(f"{col}:length"))


def one_of(col: str, allowed: list[str], value: Column | None = None) -> Column:
    v = F.col(col) if value is None else value
    return F.when(v.isNotNull() & ~v.isin(*allowed), F.lit(f"{col}:enum"))


def violations(*checks: Column) -> Column:
    """Ascending array of the codes of the broken rules."""
    return F.array_sort(F.array_compact(F.array(*checks)))


def login_violations() -> Column:
    return violations(
        in_range("log_id", 0, INT64_MAX),
        required("user_id"),
        in_range("user_id", 0, UINT32_MAX),
        required("event_time"),
        required("ip_address"),
        max_length("ip_address", 45),
        required("status"),
        one_of("status", ["success", "failure"]),
        max_length("log_hash", 128),
    )


def validate_logins(logins: DataFrame) -> DataFrame:
    """Column rules of the logins table, one row per log_id."""
    return logins_once(logins).select("log_id", login_violations().alias("violations"))


def user_violations() -> Column:
    return violations(
        in_range("user_id", 0, UINT32_MAX),
        required("username"),
        max_length("username", 50),
        required("password_hash"),
        max_length("password_hash", 255),
    )


def validate_users(users: DataFrame) -> DataFrame:
    """Column rules of the users table, one row per users row."""
    return users.select("user_id", user_violations().alias("violations"))


def alert_violations() -> Column:
    return violations(
        in_range("alert_id", 0, INT64_MAX),
        in_range("log_id", 0, INT64_MAX),
        required("alert_type"),
        max_length("alert_type", 50),
        one_of("severity", ["low", "medium", "high"]),
    )


def validate_alerts(alerts: DataFrame) -> DataFrame:
    """Column rules of the alerts table, one row per alerts row."""
    return alerts.select("alert_id", alert_violations().alias("violations"))


def entry_violations() -> Column:
    return violations(
        in_range("ip_id", 0, UINT32_MAX),
        required("ip_address"),
        max_length("ip_address", 45),
        max_length("reason", 255),
    )


def validate_ip_blacklist(blacklist: DataFrame) -> DataFrame:
    """Column rules of the blacklist table, one row per entry."""
    return blacklist.select("ip_id", entry_violations().alias("violations"))


def feed_violations() -> Column:
    """Rules a raw feed event must meet before it is stored; the address and
    status are checked after trimming white space (and lower-casing)."""
    ip = strip_space("ip_address")
    status = F.lower(strip_space("status"))
    return violations(
        required("user_id"),
        in_range("user_id", 0, UINT32_MAX),
        required("event_time"),
        F.when(F.col("ip_address").isNull() | (ip == ""), F.lit("ip_address:required")),
        max_length("ip_address", 45, ip),
        required("status"),
        one_of("status", ["success", "failure"], status),
    )


def validate_login_feed(feed: DataFrame) -> DataFrame:
    """Column rules for raw feed events, one row per feed row."""
    return feed.select(*feed.columns, feed_violations().alias("violations"))


def validate_user_signups(signups: DataFrame) -> DataFrame:
    """Column rules of the users table applied to sign-up requests."""
    return signups.select(
        "signup_id",
        violations(
            required("username"),
            max_length("username", 50),
            required("password_hash"),
            max_length("password_hash", 255),
        ).alias("violations"),
    )


def validate_rows(df: DataFrame, table: str) -> DataFrame:
    """The column rules of ``table`` (``logins``, ``users``, ``alerts``,
    ``ip_blacklist``, ``login_feed`` or ``user_signups``) for ``df``."""
    validators = {
        "logins": validate_logins,
        "users": validate_users,
        "alerts": validate_alerts,
        "ip_blacklist": validate_ip_blacklist,
        "login_feed": validate_login_feed,
        "user_signups": validate_user_signups,
    }
    if table not in validators:
        raise ValueError(f"no column rules for table {table!r}")
    return validators[table](df)


# --- keys and references --------------------------------------------------


def duplicate_keys(df: DataFrame, keys: list[str | Column], names: list[str] | None = None) -> DataFrame:
    """Key values found on more than one row, with their count ``n``."""
    names = names or [k if isinstance(k, str) else f"key{i}" for i, k in enumerate(keys)]
    cols = [(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(keys, names)]
    return df.groupBy(*cols).agg(F.count("*").alias("n")).filter(F.col("n") > 1)


def duplicate_log_ids(logins: DataFrame) -> DataFrame:
    """``log_id, n`` for ids stored on more than one row."""
    return duplicate_keys(logins, ["log_id"])


def duplicate_blacklist_ips(blacklist: DataFrame) -> DataFrame:
    """``ip_address, n`` for lower-cased addresses listed more than once."""
    return duplicate_keys(blacklist, [lower_ip()], ["ip_address"])


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """``user_id, username, n`` for accounts whose name equals another's
    under the case- and accent-insensitive collation.

    Group sizes come from a partial aggregate, and are joined back on the
    collated name, so a very common name is split by adaptive skew handling
    rather than gathered in one window partition.
    """
    keyed = users.select("user_id", "username", name_key().alias("_name"))
    groups = keyed.groupBy("_name").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    return keyed.join(groups, "_name").select("user_id", "username", "n")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``key`` matches no ``parent`` row; a
    NULL reference is legal and never an orphan."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias(key))
    return child.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")


def orphan_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """``log_id, user_id`` of logins whose user is not in users."""
    lost = logins.select("log_id", "user_id").join(users.select("user_id"), "user_id", "left_anti")
    return lost.dropDuplicates(["log_id"]).select("log_id", "user_id")


def orphan_alerts(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    """``alert_id, log_id`` of alerts pointing at a login that does not
    exist; a NULL log_id is legal."""
    pointed = alerts.filter(F.col("log_id").isNotNull()).select("alert_id", "log_id")
    return pointed.join(logins.select("log_id"), "log_id", "left_anti").select("alert_id", "log_id")
