"""Attacks as a whole: addresses that try many accounts, and bursts of alerts on one account.

Both rules split a hot address or account by time slice, as the detection
rules do, and never collect the accounts or addresses they count.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions import clock, interval, lower_ip, minute_slice
from authwatch.operators.detect import TEN_MINUTES, bruteforce_events
from authwatch.operators.shared import SLICE_MINUTES
from authwatch.workspace import settle


def spray_attacks(
    logins: DataFrame, users: int = 5, window: timedelta = TEN_MINUTES, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Addresses whose failed logins name at least ``users`` accounts within ``window``.

    Columns ``ip_address`` (lower case), ``first_at``, when the count first
    reaches ``users``, and ``most_users``, the largest count.

    An account counts at an address from a failure until ``window`` after it;
    where the next failure comes sooner, both make one stretch.  So every account
    has separate stretches, and a running sum of their starts and ends is the
    exact number of accounts.  Failures still counted when a time slice begins
    are carried into it, and each slice is summed alone.
    """
    width = max(slice_minutes, ceil(window / timedelta(minutes=1)))
    until = F.col("event_time") + interval(window)
    slices = F.array_distinct(F.array(minute_slice("event_time", width), minute_slice(until, width)))
    failures = (
        logins.filter((F.col("status") == "failure") & F.col("event_time").isNotNull() & F.col("ip_address").isNotNull() & F.col("user_id").isNotNull())
        .select(lower_ip().alias("ip_address"), "user_id", "event_time", F.explode(slices).alias("_slice"))
        .repartition("ip_address", "_slice")
        .dropDuplicates(["ip_address", "_slice", "user_id", "event_time"])
    )
    tries = Window.partitionBy("ip_address", "_slice", "user_id").orderBy("event_time")
    before, after = F.lag("event_time").over(tries), F.lead("event_time").over(tries)
    starts = F.when(before.isNull() | (before + interval(window) < F.col("event_time")), F.struct(F.col("event_time").alias("_t"), F.lit(1).alias("_delta")))
    ends = F.when(after.isNull() | (after > until), F.struct(until.alias("_t"), F.lit(-1).alias("_delta")))
    # At one time accounts are added before others are taken back: both ends of the window count.
    running = Window.partitionBy("ip_address", "_slice").orderBy("_t", F.col("_delta").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        failures.select("ip_address", "_slice", F.array_compact(F.array(starts, ends)).alias("_marks"))
        .select("ip_address", "_slice", F.inline("_marks"))
        .withColumn("_users", F.sum("_delta").over(running))
        .filter(F.col("_users") >= users)
        .groupBy("ip_address")
        .agg(F.min("_t").alias("first_at"), F.max("_users").alias("most_users"))
    )


def attack_incidents(logins: DataFrame, gap: timedelta = TEN_MINUTES, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """Each account's brute-force alerts, gathered into incidents, and whether the attacker got in.

    An incident lasts while each alert comes at most ``gap`` after the one
    before.  Columns ``user_id, started_at, ended_at, alerts, addresses`` (how
    many different ones, in lower case) and ``breached_at``: the first successful
    login from one of them between the start and ``gap`` after the end.

    Alerts are first joined into stretches inside time slices.  Few stretches fit
    a slice, so joining neighbouring ones takes one small window per account.
    """
    slice_minutes = max(slice_minutes, ceil(gap / timedelta(minutes=1)))
    alerts = bruteforce_events(logins).select(
        "user_id", "created_at", lower_ip().alias("ip_key"), minute_slice("created_at", slice_minutes).alias("_slice")
    )
    near = Window.partitionBy("user_id", "_slice").orderBy("created_at")
    late = F.coalesce(F.lag("created_at").over(near) + interval(gap) < F.col("created_at"), F.lit(False))
    stretch = ["user_id", "_slice", "_stretch"]
    by_address = settle(
        alerts.withColumn("_late", late.cast("int"))
        .withColumn("_stretch", F.sum("_late").over(near))
        .groupBy(*stretch, "ip_key")
        .agg(F.count("*").alias("alerts"), F.min("created_at").alias("first"), F.max("created_at").alias("last")),
        "alert-stretches",
    )
    ordered = Window.partitionBy("user_id").orderBy("first")
    apart = F.coalesce(F.lag("last").over(ordered) + interval(gap) < F.col("first"), F.lit(True))
    starts = (
        by_address.groupBy(*stretch)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("_start", F.when(apart, F.col("first")))
        .select(*stretch, F.max("_start").over(ordered).alias("started_at"))
    )
    key = ["user_id", "started_at"]
    sources = settle(
        by_address.join(starts, stretch).groupBy(*key, "ip_key").agg(F.sum("alerts").alias("alerts"), F.max("last").alias("ended_at")),
        "incident-addresses",
    )
    incidents = sources.groupBy(*key).agg(F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"), F.count("*").alias("addresses"))

    until = F.col("ended_at") + interval(gap)
    spans = incidents.select(
        *key, until.alias("_until"),
        F.explode(F.sequence(minute_slice("started_at", slice_minutes), minute_slice(until, slice_minutes))).alias("_slice"),
    )
    entries = logins.filter(F.col("status") == "success").select("user_id", lower_ip().alias("ip_key"), clock().alias("_clock"))
    breaches = (
        entries.withColumn("_slice", minute_slice("_clock", slice_minutes))
        .join(spans, ["user_id", "_slice"])
        .filter(F.col("_clock").between(F.col("started_at"), F.col("_until")))
        .groupBy(*key, "ip_key")
        .agg(F.min("_clock").alias("_clock"))
        .join(sources.select(*key, "ip_key"), [*key, "ip_key"], "left_semi")
        .groupBy(*key)
        .agg(F.min("_clock").alias("breached_at"))
    )
    return incidents.join(breaches, key, "left").select(*key, "ended_at", "alerts", "addresses", "breached_at")
