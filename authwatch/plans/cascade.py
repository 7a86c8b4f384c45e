"""The detection cascade: ingest, brute-force alerts, storage, blacklist.

One batch of the raw feed is validated and normalised; accepted rows get new
log ids and are appended to logins, refused rows go to the quarantine table.
New failures raise brute-force alerts counting the stored history in each
user's window (the history is cut to the look-back of the batch, so the scan
of stored logins is pushed down to recent rows).  New alerts are appended to
alerts, and addresses that reach three brute-force alerts in thirty minutes
on a new alert, stored alerts counting, are added to the blacklist if absent.

``replay_detection_batches`` runs the cascade one ingest day at a time,
carrying the stored tables forward; the alerts equal one run over the whole
feed, and a stopped replay resumes after its last finished batch.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authwatch.functions import clock, interval, lower_ip, ntz_literal
from authwatch.operators import detect
from authwatch.operators.blacklist import blacklist_additions
from authwatch.operators.ids import assign_ids, max_id
from authwatch.operators.ingest import accepted_rows, judge_feed, number_logins, refused_rows
from authwatch.operators.shared import recent_counts
from authwatch.plans.store import TableStore
from authwatch.schemas import BRUTE_FORCE_TYPE, CASCADE_ALERTS, IP_BLACKLIST
from authwatch.workspace import settle

CASCADE_COLUMNS = [
    "user_id", "ip_address", "event_time", "ingest_time", "log_id",
    "alert_type", "severity", "description", "created_at",
]


def _empty(like: DataFrame, schema: StructType, columns: list[str]) -> DataFrame:
    return like.sparkSession.createDataFrame([], schema).select(*columns)


def feed_alerts(
    accepted: DataFrame,
    logins: DataFrame,
    threshold: int = 5,
    window: timedelta = detect.TEN_MINUTES,
) -> DataFrame:
    """Brute-force alerts raised by accepted feed rows, counting stored
    failures.  Feed rows arrive at their ingest_time; stored rows at
    ``coalesce(ingest_time, event_time)``; ties go by log_id, and feed ids lie
    above stored ones."""
    start = accepted.agg(F.min("ingest_time")).first()[0]
    new = (
        accepted.filter(F.col("status") == "failure")
        .select("log_id", "user_id", "event_time", "ip_address", "ingest_time")
        .withColumn("_clock", F.col("ingest_time"))
        .withColumn("_new", F.lit(True))
    )
    if start is None:
        return _empty(accepted, CASCADE_ALERTS, CASCADE_COLUMNS)
    cutoff = ntz_literal(start) - interval(window)
    old = (
        logins.filter((F.col("status") == "failure") & (F.col("event_time") >= cutoff))
        .select("log_id", "user_id", "event_time", "ip_address", "ingest_time")
        .withColumn("_clock", clock())
        .withColumn("_new", F.lit(False))
    )
    hits = detect.failure_hits(old.unionByName(new), window)
    alerting = hits.filter(F.col("_new") & (F.col("hits") >= threshold))
    return detect.brute_force_rows(alerting.withColumn("created_at", F.col("ingest_time"))).select(
        *CASCADE_COLUMNS
    )


def alert_events(alerts: DataFrame, logins: DataFrame, since: datetime | None = None) -> DataFrame:
    """Stored alerts that count for blacklisting as ``alert_id, created_at,
    ip_key``, with ``since`` only those from then on.

    The logins are then read only for the range of ids that these alerts point
    at.  Ids follow arrival, so the scan skips the files of older logins."""
    if since is not None:
        recent = (F.col("alert_type") == BRUTE_FORCE_TYPE) & (F.col("created_at") >= ntz_literal(since))
        alerts = settle(alerts.filter(recent), "recent-alerts")
        first, last = alerts.agg(F.min("log_id"), F.max("log_id")).first()
        logins = logins.filter(F.col("log_id").between(first, last))
    return detect.alert_addresses(alerts, logins)


def new_listings(
    history: DataFrame,
    new_alerts: DataFrame,
    threshold: int = 3,
    window: timedelta = detect.THIRTY_MINUTES,
) -> DataFrame:
    """Addresses that reach ``threshold`` brute-force alerts within
    ``window`` when a new alert arrives, earlier alerts counting.

    ``history`` carries ``alert_id, created_at, ip_key`` (see
    ``alert_events``); ``new_alerts`` carries ``alert_id, created_at,
    ip_address``.  The history is cut to the look-back of the new alerts."""
    new_alerts = new_alerts.select("alert_id", "created_at", "ip_address")
    start = new_alerts.agg(F.min("created_at")).first()[0]
    if start is None:
        return _empty(new_alerts, IP_BLACKLIST, ["ip_address", "reason", "date_added"])
    fresh = new_alerts.select("alert_id", "created_at", lower_ip().alias("ip_key")).withColumn("_new", F.lit(True))
    cutoff = ntz_literal(start) - interval(window)
    old = history.filter(F.col("created_at") >= cutoff).select(
        "alert_id", "created_at", "ip_key").withColumn("_new", F.lit(False))
    # The recent alerts are few; checkpointing them keeps the joins that
    # found them from running once per branch of the window count.
    events = settle(old.unionByName(fresh), "alert-events")
    hits = recent_counts(events, "ip_key", "created_at", "alert_id", window)
    qualified = hits.filter(F.col("_new") & (F.col("hits") >= threshold))
    return (
        qualified.groupBy("ip_key")
        .agg(F.min("created_at").alias("date_added"))
        .select(F.col("ip_key").alias("ip_address"), F.lit(detect.BLACKLIST_REASON).alias("reason"), "date_added")
    )


def number_alerts(raised: DataFrame, alerts: DataFrame, start: int | None = None) -> DataFrame:
    """Give new alerts ids after ``start`` (by default the largest stored
    alert_id), in (created_at, log_id) order."""
    start = max_id(alerts, "alert_id") if start is None else start
    return assign_ids(raised, "alert_id", ["created_at", "log_id"], start)


def store_feed(store: TableStore, batch: str, feed: DataFrame) -> None:
    """Check the feed once, append its accepted rows to logins under new ids
    and set the refused ones aside in the quarantine."""
    judged = settle(judge_feed(feed, store.read("users")), "judged-feed")
    store.write("logins", batch, number_logins(accepted_rows(judged), store.max_id("logins", exclude=batch)))
    store.write("quarantine", batch, refused_rows(judged))


def run_batch(
    store: TableStore, batch: str, feed: DataFrame, alerting: bool = True, listing: bool = True
) -> DataFrame:
    """Run the cascade for one batch and persist it under ``batch``: logins
    and quarantine, then (with ``alerting``) the raised alerts and alerts,
    then (with ``listing``) blacklist additions, then the finished marker.

    Each stage reads back what the previous one wrote, so later stages never
    recompute earlier ones.  A rerun ignores and replaces the batch's own
    earlier output.  Returns the batch's alerts (empty without alerting)."""
    logins = store.read("logins", exclude=batch)
    alerts = store.read("alerts", exclude=batch)

    store_feed(store, batch, feed)
    accepted = store.read_batch("logins", batch)
    if not alerting:
        store.finish(batch)
        return _empty(accepted, CASCADE_ALERTS, CASCADE_COLUMNS)

    raised = number_alerts(feed_alerts(accepted, logins), alerts, store.max_id("alerts", exclude=batch))
    store.write("cascade_alerts", batch, raised)
    raised = store.read_batch("cascade_alerts", batch)
    store.write("alerts", batch, raised)

    if listing:
        blacklist = store.read("ip_blacklist", exclude=batch)
        start = raised.agg(F.min("created_at")).first()[0]
        history = alert_events(alerts, logins, start and start - detect.THIRTY_MINUTES)
        additions = blacklist_additions(
            blacklist, new_listings(history, raised), store.max_id("ip_blacklist", exclude=batch)
        )
        store.write("ip_blacklist", batch, additions)
    store.finish(batch)
    return raised.select(*CASCADE_COLUMNS)


def replay_detection_batches(store: TableStore, feed: DataFrame) -> DataFrame:
    """Run the cascade one ingest day at a time, in date order, skipping
    days already finished; returns every alert raised over all batches."""
    days = [r[0] for r in feed.select(F.to_date("ingest_time").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        name = day.isoformat()
        if not store.finished(name):
            run_batch(store, name, feed.filter(F.to_date("ingest_time") == F.lit(name).cast("date")))
    return store.read("cascade_alerts").select(*CASCADE_COLUMNS)


def backfill_alerts(store: TableStore, batch: str = "backfill") -> None:
    """Append the missed brute-force alerts of the stored logins to alerts,
    numbered by (created_at, log_id), then the addresses that qualify with them
    to the blacklist.  Stored rows stay as they are; a second backfill adds none."""
    logins, alerts = store.read("logins"), store.read("alerts", exclude=batch)
    missed = detect.missed_alerts(logins, alerts)
    store.write("alerts", batch, number_alerts(missed, alerts, store.max_id("alerts", exclude=batch)))
    listed = detect.auto_blacklist(store.read("alerts"), logins)
    blacklist = store.read("ip_blacklist", exclude=batch)
    store.write("ip_blacklist", batch, blacklist_additions(blacklist, listed, store.max_id("ip_blacklist", exclude=batch)))
