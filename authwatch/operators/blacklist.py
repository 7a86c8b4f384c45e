"""Blacklist joins: insert-if-absent merges, login flags and alert sources.

Addresses compare in lower case with no trimming, so an entry stored with a
leading space matches nothing.  Joins are plain equi-joins; adaptive
execution picks broadcast or sort-merge from measured sizes and splits a hot
address in a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import lower_ip
from authwatch.operators.ids import assign_ids, max_id
from authwatch.operators.shared import logins_once

BLACKLIST_COLUMNS = ["ip_id", "ip_address", "reason", "date_added"]


def listed_keys(blacklist: DataFrame) -> DataFrame:
    """Distinct lower-cased blacklisted addresses as ``_listed``."""
    return blacklist.select(lower_ip().alias("_listed")).dropDuplicates()


def blacklist_additions(blacklist: DataFrame, candidates: DataFrame, start: int | None = None) -> DataFrame:
    """Candidates whose lower-cased address equals no lower-cased stored
    address, numbered after ``start`` (by default the largest stored ip_id)
    by (date_added, ip_address)."""
    absent = candidates.join(
        listed_keys(blacklist), lower_ip() == F.col("_listed"), "left_anti"
    ).select("ip_address", "reason", "date_added")
    start = max_id(blacklist, "ip_id") if start is None else start
    numbered = assign_ids(absent, "ip_id", ["date_added", "ip_address"], start)
    return numbered.select(*BLACKLIST_COLUMNS)


def merge_blacklist(blacklist: DataFrame, candidates: DataFrame) -> DataFrame:
    """The whole blacklist after inserting absent candidates.

    Stored rows stay as they are (own duplicates included), and a listed
    entry keeps its reason and date even when a candidate is earlier.
    """
    return blacklist.select(*BLACKLIST_COLUMNS).unionByName(blacklist_additions(blacklist, candidates))


def match_blacklist(logins: DataFrame, blacklist: DataFrame, how: str = "flag") -> DataFrame:
    """Logins (once per log_id) checked against the blacklist.

    ``how='flag'`` returns ``log_id, user_id, event_time, ip_address,
    status, is_blacklisted`` for every login; ``'keep'`` returns the whole
    rows of logins from listed addresses, ``'drop'`` those of all others.
    """
    if how == "keep":
        return listed_ip_logins(logins, blacklist)
    if how == "drop":
        return logins_once(logins).join(listed_keys(blacklist), lower_ip() == F.col("_listed"), "left_anti")
    if how != "flag":
        raise ValueError(f"how must be flag, keep or drop, not {how!r}")
    once = logins_once(logins).select("log_id", "user_id", "event_time", "ip_address", "status")
    flagged = once.join(listed_keys(blacklist), lower_ip() == F.col("_listed"), "left")
    return flagged.select(
        "log_id", "user_id", "event_time", "ip_address", "status",
        F.col("_listed").isNotNull().alias("is_blacklisted"),
    )


def listed_ip_logins(logins: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Stored logins (once per log_id) from a blacklisted address."""
    once = logins_once(logins)
    return once.join(listed_keys(blacklist), lower_ip() == F.col("_listed"), "left_semi")


def blacklisted_attempts_by_day(logins: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per event date in ``logins``, the failures from listed addresses:
    ``day, attempts, attempts_after_listing``.

    The last column counts those at or after the earliest known listing of
    their address, and so shows whether listing stops attacks.
    """
    listed = blacklist.groupBy(lower_ip().alias("_listed")).agg(F.min("date_added").alias("_since"))
    once = logins_once(logins).select(F.to_date("event_time").alias("day"), "event_time", "status", lower_ip().alias("_ip"))
    attempt = (F.col("status") == "failure") & F.col("_listed").isNotNull()
    late = attempt & (F.col("event_time") >= F.col("_since"))
    return (
        once.join(listed, F.col("_ip") == F.col("_listed"), "left")
        .groupBy("day")
        .agg(F.count_if(attempt).alias("attempts"), F.count_if(late).alias("attempts_after_listing"))
    )


def alert_source_ips(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    """Each alert with a known login, with that login's stored address."""
    sources = logins.select("log_id", "ip_address").dropDuplicates(["log_id"])
    return (
        alerts.filter(F.col("log_id").isNotNull())
        .join(sources, "log_id")
        .select("alert_id", "log_id", "alert_type", "created_at", "ip_address")
    )
