"""Ingest of the raw login feed, appends and account registration.

The feed is normalised (status and address trimmed of white space and
lower-cased), exact repeats count once, and each distinct row is either
accepted into logins or quarantined with the rules it breaks, never both.
Accepted rows get their time rounded to the whole second (half up),
``processed = 0``, the integrity digest of the normalised values and new
log ids above every stored id, increasing with ingest time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import log_digest, ntz_literal, strip_space, whole_second
from authwatch.operators.ids import assign_ids, max_id
from authwatch.operators.integrity import name_key
from authwatch.operators.shared import logins_once
from authwatch.schemas import LOGIN_FEED, LOGINS, UINT32_MAX

FEED_COLUMNS = [f.name for f in LOGIN_FEED.fields]
LOGIN_COLUMNS = [f.name for f in LOGINS.fields]
ALERT_COLUMNS = ["alert_id", "log_id", "alert_type", "severity", "description", "created_at"]


def judge_feed(feed: DataFrame, users: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct feed rows with normalised values and their refusal codes.

    Pass ``deduplicate=False`` when exact repeats are already removed, so a
    stream keeps no second state of the rows it has seen."""
    distinct = feed.select(*FEED_COLUMNS)
    if deduplicate:
        distinct = distinct.dropDuplicates()
    known = users.select(F.col("user_id").alias("_known_id")).dropDuplicates()
    flagged = distinct.join(known, distinct["user_id"] == known["_known_id"], "left")
    ip = strip_space("ip_address")
    uid = F.col("user_id")
    in_range = (uid >= 0) & (uid <= UINT32_MAX)
    status = F.lower(strip_space("status"))
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(uid.isNull(), F.lit("user_id_missing")),
                F.when(uid.isNotNull() & ~in_range, F.lit("user_id_range")),
                F.when(in_range & F.col("_known_id").isNull(), F.lit("user_unknown")),
                F.when(F.col("event_time").isNull(), F.lit("event_time_missing")),
                F.when(F.col("ip_address").isNull() | (ip == ""), F.lit("ip_missing")),
                F.when(F.char_length(ip) > 45, F.lit("ip_length")),
                F.when(status.isNull() | ~status.isin("success", "failure"), F.lit("status_invalid")),
            )
        )
    )
    return flagged.select(
        *FEED_COLUMNS,
        F.lower(ip).alias("_ip"),
        status.alias("_status"),
        reasons.alias("reasons"),
    )


def refused_rows(judged: DataFrame) -> DataFrame:
    """The rows of ``judge_feed`` that break a rule, as received, with ``reasons``."""
    return judged.filter(F.size("reasons") > 0).select(*FEED_COLUMNS, "reasons")


def quarantine_login_feed(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct feed rows that ingest refuses: the five columns as received
    and ``reasons``, the ascending codes of the broken rules."""
    return refused_rows(judge_feed(feed, users))


def normalised_feed(feed: DataFrame, users: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Accepted feed rows with normalised values, rounded times,
    ``processed = 0`` and digests, without ids yet (see ``judge_feed`` for
    ``deduplicate``)."""
    return accepted_rows(judge_feed(feed, users, deduplicate))


def accepted_rows(judged: DataFrame) -> DataFrame:
    """The rows of ``judge_feed`` that keep all rules, as ``normalised_feed`` gives them."""
    ok = judged.filter(F.size("reasons") == 0)
    rounded = ok.select(
        "user_id",
        whole_second("event_time").alias("event_time"),
        F.col("_ip").alias("ip_address"),
        F.col("_status").alias("status"),
        "ingest_time",
    )
    return rounded.select(
        "user_id",
        "event_time",
        "ip_address",
        "status",
        F.lit(0).cast("tinyint").alias("processed"),
        log_digest().alias("log_hash"),
        "ingest_time",
    )


def ingest_login_feed(
    feed: DataFrame, logins: DataFrame, users: DataFrame, first_id: int | None = None
) -> DataFrame:
    """Accepted feed rows as logins rows under new log ids.

    Ids follow ingest time and continue after ``first_id - 1`` (by default
    after the largest stored log_id).
    """
    start = max_id(logins, "log_id") if first_id is None else first_id - 1
    return number_logins(normalised_feed(feed, users), start)


def number_logins(rows: DataFrame, start: int) -> DataFrame:
    """Accepted feed rows as logins, with ids after ``start`` in ingest order."""
    return assign_ids(rows, "log_id", ["ingest_time"], start).select(*LOGIN_COLUMNS)


def append_logins(logins: DataFrame, new_logins: DataFrame) -> DataFrame:
    """The logins table after an append: stored rows once per log_id, then
    the new rows."""
    return logins_once(logins).select(*LOGIN_COLUMNS).unionByName(new_logins.select(*LOGIN_COLUMNS))


def assign_log_ids(feed: DataFrame, logins: DataFrame) -> DataFrame:
    """Number every raw feed row (repeats included, nothing validated) in
    ingest order with ids after the largest stored log_id."""
    return assign_ids(feed.select(*FEED_COLUMNS), "log_id", ["ingest_time"], max_id(logins, "log_id"))


def numbered_alerts(alerts: DataFrame, new_alerts: DataFrame, as_of: datetime) -> DataFrame:
    """``new_alerts`` as rows of the alerts table, with no deduplication.

    An absent ``severity`` column becomes ``low`` and an absent
    ``created_at`` becomes ``as_of``; explicit NULLs stay.  New alert ids
    follow the largest stored one, ranked by log_id.
    """
    fill: dict[str, Column] = {}
    if "severity" not in new_alerts.columns:
        fill["severity"] = F.lit("low")
    if "created_at" not in new_alerts.columns:
        fill["created_at"] = ntz_literal(as_of)
    if "description" not in new_alerts.columns:
        fill["description"] = F.lit(None).cast("string")
    completed = new_alerts.withColumns(fill) if fill else new_alerts
    completed = completed.select(*[c for c in ALERT_COLUMNS if c != "alert_id"])
    return assign_ids(completed, "alert_id", ["log_id"], max_id(alerts, "alert_id")).select(*ALERT_COLUMNS)


def append_alerts(alerts: DataFrame, new_alerts: DataFrame, as_of: datetime) -> DataFrame:
    """The alerts table after an append; see ``numbered_alerts``."""
    return alerts.select(*ALERT_COLUMNS).unionByName(numbered_alerts(alerts, new_alerts, as_of))


def _signup_reasons(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Sign-up requests with ``reason``: why a request is refused, or NULL."""
    keyed = signups.withColumn("_name", name_key())
    taken = users.select(name_key().alias("_name")).dropDuplicates()
    invalid = (
        F.when(F.col("username").isNull(), F.lit("username_missing"))
        .when(F.col("password_hash").isNull(), F.lit("password_missing"))
        .when(F.char_length("username") > 50, F.lit("username_length"))
        .when(F.char_length("password_hash") > 255, F.lit("password_length"))
    )
    checked = keyed.withColumn("reason", invalid)
    free = checked.join(taken.withColumn("_taken", F.lit(True)), "_name", "left")
    checked = free.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_taken"), F.lit("name_taken")))
    )
    firsts = (
        checked.filter(F.col("reason").isNull())
        .groupBy("_name")
        .agg(F.min("signup_id").alias("_first"))
    )
    ranked = checked.join(firsts, "_name", "left")
    return ranked.withColumn(
        "reason",
        F.coalesce(
            F.col("reason"),
            F.when(F.col("signup_id") != F.col("_first"), F.lit("name_repeated")),
        ),
    ).drop("_taken", "_first")


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Accepted sign-ups as new accounts: ``signup_id, user_id, username,
    password_hash`` with user ids after the largest stored one, in
    signup_id order.

    A request is refused when a name or hash is missing or too long, the name
    is taken by a stored account under the case- and accent-insensitive
    comparison, or an earlier accepted request has that name.
    """
    accepted = _signup_reasons(users, signups).filter(F.col("reason").isNull())
    rows = accepted.select("signup_id", "username", "password_hash")
    numbered = assign_ids(rows, "user_id", ["signup_id"], max_id(users, "user_id"))
    return numbered.select("signup_id", "user_id", "username", "password_hash")


def refused_signups(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Refused sign-up requests with the reason: ``signup_id, username,
    reason``."""
    return _signup_reasons(users, signups).filter(F.col("reason").isNotNull()).select(
        "signup_id", "username", "reason"
    )
