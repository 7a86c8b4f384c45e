"""Detection rules: brute-force alerts, automatic blacklisting and scans.

The brute-force rule fires when a failed login arrives while its user has at
least ``threshold`` failures whose event time lies no earlier than the
arriving row's clock minus ``window``.  Only rows that arrived earlier (or
the row itself) count, there is no upper bound on event time, successes
neither count nor reset, and there is no cooldown.

That is not a ``RANGE`` window: a range frame also counts same-second peers
that arrive later.  It is computed exactly as a running sum of marks: each
failure adds +1 at its arrival (if it is inside the window when it arrives)
and -1 when it leaves the window (``event_time + window``).  Sorted by time,
arrivals before departures, then arrival order, the running sum at a
failure's arrival is the count the rule compares with the threshold.

Where rows arrive at their own event time, each is counted for just
``window`` and ``recent_counts`` needs one exchange.  With a separate arrival
clock a row dated ahead counts for any length of time, so ``window_counts``
takes the sum with ``running_totals``.  Both spread a hot user or address over
many tasks by time slice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import clock, interval, lower_ip, minute_slice, ntz_literal
from authwatch.operators.shared import SLICE_MINUTES, logins_once, recent_counts, running_totals
from authwatch.schemas import (
    BLACKLIST_REASON,
    BRUTE_FORCE_DESCRIPTION,
    BRUTE_FORCE_TYPE,
    SCAN_TYPE,
)
from authwatch.workspace import settle

TEN_MINUTES = timedelta(minutes=10)
THIRTY_MINUTES = timedelta(minutes=30)

ALERT_COLUMNS = ["log_id", "user_id", "alert_type", "severity", "description", "created_at"]


def window_counts(
    rows: DataFrame,
    key: str,
    arrive: str,
    expire_from: str,
    seq: str,
    window: timedelta,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Count, at each row's arrival, rows of its key that arrived no later
    (in ``(arrive, seq)`` order) and whose ``expire_from`` is at least the
    arrival time minus ``window``.  Returns the rows with a ``hits`` column.

    Rows sharing ``seq`` are copies of one row and count once; they are
    removed inside the exchange that the running total needs anyway.
    """
    w = interval(window)
    live = (F.col(expire_from) + w) >= F.col(arrive)
    mark = F.struct(
        F.col(arrive).alias("_t"),
        F.lit(0).alias("_kind"),
        F.when(live, 1).otherwise(0).alias("_delta"),
    )
    leave = F.when(
        live,
        F.struct(
            (F.col(expire_from) + w).alias("_t"),
            F.lit(1).alias("_kind"),
            F.lit(-1).alias("_delta"),
        ),
    )
    cols = rows.columns
    marks = rows.select("*", F.inline(F.filter(F.array(mark, leave), lambda m: m.isNotNull())))
    counted = running_totals(
        marks.withColumn("_slice", minute_slice("_t", slice_minutes)),
        keys=[key],
        order=["_t", "_kind", seq],
        slice_col="_slice",
        totals={"hits": F.col("_delta")},
        distinct_on=["_kind", seq],
    )
    return counted.filter(F.col("_kind") == 0).select(*cols, "hits")


def brute_force_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        "*",
        F.lit(BRUTE_FORCE_TYPE).alias("alert_type"),
        F.lit("high").alias("severity"),
        F.concat(F.lit(BRUTE_FORCE_DESCRIPTION), F.col("user_id").cast("string")).alias("description"),
    )


def failure_hits(
    failures: DataFrame,
    window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Window counts for failures with columns ``user_id, log_id,
    event_time, _clock``; arrival order is ``(_clock, log_id)``."""
    return window_counts(failures, "user_id", "_clock", "event_time", "log_id", window, slice_minutes)


def bruteforce_events(
    logins: DataFrame,
    threshold: int = 5,
    window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Alerting failures with their address: the login columns needed
    downstream plus alert_type, severity, description and created_at."""
    failures = (
        logins.filter(F.col("status") == "failure")
        .select("log_id", "user_id", "event_time", "ip_address", "ingest_time")
        .withColumn("_clock", clock())
    )
    hits = failure_hits(failures, window, slice_minutes)
    alerting = hits.filter(F.col("hits") >= threshold).withColumn("created_at", F.col("_clock"))
    return brute_force_rows(alerting).drop("_clock", "hits")


def bruteforce_alerts(
    logins: DataFrame,
    threshold: int = 5,
    window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """One high alert per failure that arrives while its user has at least
    ``threshold`` failures in ``window``; the clock is
    ``coalesce(ingest_time, event_time)`` and becomes ``created_at``."""
    return bruteforce_events(logins, threshold, window, slice_minutes).select(*ALERT_COLUMNS)


def missed_alerts(logins: DataFrame, alerts: DataFrame) -> DataFrame:
    """Brute-force alerts that the logins give and ``alerts`` lacks; alerts of
    other types on the same login do not stand in for them."""
    stored = alerts.filter(F.col("alert_type") == BRUTE_FORCE_TYPE).select("log_id")
    return bruteforce_alerts(logins).join(stored, "log_id", "left_anti")


def bruteforce_alerts_event_clock(
    logins: DataFrame,
    threshold: int = 5,
    window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """The brute-force rule with one clock: each failure arrives at its own
    event time, so arrival order is ``(event_time, log_id)``."""
    failures = logins.filter((F.col("status") == "failure") & F.col("event_time").isNotNull())
    failures = failures.select("log_id", "user_id", "event_time")
    hits = recent_counts(failures, "user_id", "event_time", "log_id", window, slice_minutes)
    alerting = hits.filter(F.col("hits") >= threshold).withColumn("created_at", F.col("event_time"))
    return brute_force_rows(alerting).select(*ALERT_COLUMNS)


def listings_from_alerts(events: DataFrame, seq: str, threshold: int, window: timedelta, slice_minutes: int) -> DataFrame:
    """Addresses whose alert count reaches ``threshold`` within ``window``.

    ``events`` has ``ip_key`` (lower-cased address), ``created_at`` and the
    tie-breaking column ``seq``; arrival order is ``(created_at, seq)``.
    """
    hits = recent_counts(events, "ip_key", "created_at", seq, window, slice_minutes)
    return (
        hits.filter(F.col("hits") >= threshold)
        .groupBy("ip_key")
        .agg(F.min("created_at").alias("date_added"))
        .select(
            F.col("ip_key").alias("ip_address"),
            F.lit(BLACKLIST_REASON).alias("reason"),
            "date_added",
        )
    )


def alert_addresses(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    """Stored brute-force alerts that count for blacklisting, with the
    lower-cased address of their login: ``alert_id, created_at, ip_key``."""
    counted = alerts.filter(
        (F.col("alert_type") == BRUTE_FORCE_TYPE)
        & F.col("created_at").isNotNull()
        & F.col("log_id").isNotNull()
    ).select("alert_id", "log_id", "created_at")
    # Join first, then drop the repeats that copies of a login produce: the
    # alerts are the small side, so the logins need not be shuffled for a
    # dedupe of their own.
    sources = logins.select("log_id", lower_ip().alias("ip_key"))
    joined = counted.join(sources, "log_id").select("alert_id", "created_at", "ip_key")
    # The time is part of the key so that a look-back on it reaches the scan.
    return joined.dropDuplicates(["alert_id", "created_at"])


def auto_blacklist(
    alerts: DataFrame,
    logins: DataFrame,
    threshold: int = 3,
    window: timedelta = THIRTY_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Addresses reaching ``threshold`` stored brute-force alerts within
    ``window``, with the first time they did (``ip_address, reason,
    date_added``).  Existing blacklist entries are not consulted."""
    events = alert_addresses(alerts, logins)
    return listings_from_alerts(events, "alert_id", threshold, window, slice_minutes)


def auto_blacklist_from_logins(
    logins: DataFrame,
    threshold: int = 3,
    window: timedelta = THIRTY_MINUTES,
    alert_threshold: int = 5,
    alert_window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Raise brute-force alerts from logins, then list the addresses that
    gather ``threshold`` of them within ``window``.

    The alerts (a small fraction of the logins) are written once, so the
    listing's two passes over them do not recompute the alert rule."""
    events = settle(bruteforce_events(logins, alert_threshold, alert_window, slice_minutes).select(
        "log_id", "created_at", lower_ip().alias("ip_key")
    ), "recent-alerts")
    return listings_from_alerts(events, "log_id", threshold, window, slice_minutes)


def recent_failures(logins: DataFrame, as_of: datetime, window: timedelta = TEN_MINUTES) -> DataFrame:
    """Failures dated at or after ``as_of - window``, with no upper bound,
    one row per log_id.  The filter reaches the Parquet scan."""
    cutoff = ntz_literal(as_of) - interval(window)
    return logins_once(logins.filter((F.col("status") == "failure") & (F.col("event_time") >= cutoff)))


def _scan_rows(grouped: DataFrame, created_at) -> DataFrame:
    return grouped.select(
        *[c for c in grouped.columns if c in ("run_id",)],
        "log_id",
        "user_id",
        F.lit(SCAN_TYPE).alias("alert_type"),
        F.lit("medium").alias("severity"),
        F.concat(F.lit("User "), F.col("user_id").cast("string"), F.lit(" has multiple failed attempts")).alias(
            "description"
        ),
        created_at.alias("created_at"),
    )


def scan_failed_logins(
    logins: DataFrame, as_of: datetime, threshold: int = 5, window: timedelta = TEN_MINUTES
) -> DataFrame:
    """The manual scan: one medium alert per user with at least
    ``threshold`` failures dated at or after ``as_of - window``, tied to the
    largest such log_id and created at ``as_of``."""
    recent = recent_failures(logins, as_of, window)
    grouped = (
        recent.groupBy("user_id")
        .agg(F.max("log_id").alias("log_id"), F.count("*").alias("n"))
        .filter(F.col("n") >= threshold)
    )
    return _scan_rows(grouped, ntz_literal(as_of)).select(*ALERT_COLUMNS)


def scheduled_scans(
    scan_runs: DataFrame,
    logins: DataFrame,
    threshold: int = 5,
    window: timedelta = TEN_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """The manual scan at every ``scan_runs.as_of``, over logins that had
    arrived by then (clock at most as_of).

    A failure counts for the runs whose as_of lies in
    ``[clock, event_time + window]``.  Runs and failures meet on an
    equi-join over time slices: each failure is expanded to the slices its
    interval touches, so no pair outside a shared slice is ever formed.
    Intervals are cut to the range of the runs first, so a login dated far in
    the future takes no more slices than any other.
    """
    w = interval(window)
    first, last = scan_runs.agg(F.min("as_of"), F.max("as_of")).first()
    if first is None:
        first = last = datetime(1970, 1, 1)
    failures = (
        logins.filter(F.col("status") == "failure")
        .select("log_id", "user_id", "event_time", "ingest_time")
        .withColumn("_from", F.greatest(clock(), ntz_literal(first)))
        .withColumn("_to", F.least(F.col("event_time"), ntz_literal(last)) + w)
        .filter(F.col("_from") <= F.col("_to"))
        .withColumn(
            "_slice",
            F.explode(F.sequence(minute_slice("_from", slice_minutes), minute_slice("_to", slice_minutes))),
        )
    )
    runs = scan_runs.select("run_id", "as_of").withColumn("_slice", minute_slice("as_of", slice_minutes))
    matched = failures.join(runs, "_slice").filter(
        (F.col("as_of") >= F.col("_from")) & (F.col("as_of") <= F.col("_to"))
    )
    grouped = (
        matched.groupBy("run_id", "as_of", "user_id")
        .agg(F.max("log_id").alias("log_id"), F.countDistinct("log_id").alias("n"))
        .filter(F.col("n") >= threshold)
    )
    return _scan_rows(grouped, F.col("as_of")).select(
        "run_id", "user_id", "log_id", "alert_type", "severity", "description", "created_at"
    )
