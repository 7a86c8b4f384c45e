"""The login history replayed as if each address were blocked once it is listed.

Blocking an address removes later failures, so it changes which alerts follow
and which addresses they list.  Instead of going through the logins one by one,
the rules run again and again, each time with the addresses blocked that the run
before listed.  Blocking more can only raise fewer alerts and list later, so what
two runs in a row give for an address encloses its true listing: it is final where
they agree, and otherwise every later run falls between them.  The first run reads
all failures, later ones only those that an address still open can depend on.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import clock, interval, lower_ip, minute_slice
from authwatch.operators.detect import TEN_MINUTES, THIRTY_MINUTES, failure_hits
from authwatch.operators.shared import logins_once, recent_counts
from authwatch.workspace import settle


def _blocked() -> Column:
    """Whether a login arrives after the alert that listed its address."""
    return F.coalesce(F.struct("_clock", "log_id") > F.col("_listed"), F.lit(False))


def _listings(
    failures: DataFrame, alert_threshold: int, alert_window: timedelta, threshold: int, window: timedelta
) -> DataFrame:
    """The first alert that lists each address when all ``failures`` are let in:
    ``ip_key`` and its ``(_clock, log_id)`` as ``_found``."""
    alerts = failure_hits(failures, alert_window).filter((F.col("hits") >= alert_threshold) & F.col("ip_key").isNotNull())
    hits = recent_counts(alerts.drop("hits"), "ip_key", "_clock", "log_id", window)
    return hits.filter(F.col("hits") >= threshold).groupBy("ip_key").agg(F.min(F.struct("_clock", "log_id")).alias("_found"))


def _still_needed(failures: DataFrame, undecided: DataFrame, alert_window: timedelta, window: timedelta) -> DataFrame:
    """The failures that can decide when the ``undecided`` addresses are listed.

    An address is listed between ``_was`` and ``_listed``, by alerts from
    ``window`` before on.  Whether those are raised depends on their users'
    failures of the last ``alert_window``, and on any that are dated ahead.
    """
    minutes = max(1, ceil(alert_window / timedelta(minutes=1)))
    last = F.when(F.col("_was").isNotNull() & F.col("_listed").isNotNull(), F.greatest("_was", "_listed"))
    spans = undecided.select("ip_key", F.least("_was._clock", "_listed._clock").alias("_first"), last.alias("_last"))
    deciding = failures.join(spans, "ip_key").filter(
        (F.col("_clock") >= F.col("_first") - interval(window))
        & F.coalesce(F.struct("_clock", "log_id") <= F.col("_last"), F.lit(True))
    )
    reach = F.sequence(minute_slice(F.col("_clock") - interval(alert_window), minutes), minute_slice("_clock", minutes))
    # Structs are never NULL, so failures without a user meet too.
    slices = deciding.select("user_id", F.explode(reach).alias("_slice")).select(F.struct("user_id", "_slice").alias("_part"))
    ahead = F.coalesce(F.col("event_time") > F.col("_clock"), F.lit(False))
    recent = failures.filter(~ahead).withColumn("_part", F.struct("user_id", minute_slice("_clock", minutes).alias("_slice")))
    dated_ahead = failures.filter(ahead).withColumn("_part", F.struct("user_id"))
    users = deciding.select(F.struct("user_id").alias("_part"))
    return (
        recent.join(slices.dropDuplicates(), "_part", "left_semi")
        .unionByName(dated_ahead.join(users.dropDuplicates(), "_part", "left_semi"), allowMissingColumns=True)
        .select(*failures.columns)
    )


def replay_with_blocking(
    logins: DataFrame,
    alert_threshold: int = 5,
    alert_window: timedelta = TEN_MINUTES,
    threshold: int = 3,
    window: timedelta = THIRTY_MINUTES,
) -> DataFrame:
    """Each address that gets listed when listed addresses are blocked:
    ``ip_address`` (lower case), ``listed_at``, and the ``blocked_failures``
    and ``blocked_successes`` that arrive from it afterwards.

    A blocked login counts for no rule.  The list starts empty and never
    shrinks; otherwise the brute-force and listing rules hold.
    """
    arrivals = settle(
        logins_once(logins).select("log_id", "user_id", "event_time", "status", lower_ip().alias("ip_key"), clock().alias("_clock")),
        "arrivals",
    )
    failures = arrivals.filter(F.col("status") == "failure").drop("status")
    rules = (alert_threshold, alert_window, threshold, window)
    first = _listings(failures, *rules)
    found = settle(first.select("ip_key", F.lit(None).cast(first.schema["_found"].dataType).alias("_was"), F.col("_found").alias("_listed")), "listings")
    undecided = ~F.col("_was").eqNullSafe(F.col("_listed"))
    while not found.filter(undecided).isEmpty():
        failures = settle(_still_needed(failures, found.filter(undecided), alert_window, window), "deciding-failures")
        let_in = failures.join(found.select("ip_key", "_listed"), "ip_key", "left").filter(~_blocked()).select(*failures.columns)
        now = F.when(undecided, F.col("_found")).otherwise(F.col("_listed"))
        found = settle(
            found.join(_listings(let_in, *rules), "ip_key", "left").select("ip_key", F.col("_listed").alias("_was"), now.alias("_listed")),
            "listings",
        )
    listed = found.filter(F.col("_listed").isNotNull()).select("ip_key", "_listed")
    blocked = arrivals.join(listed, "ip_key").withColumn("_blocked", _blocked())
    return blocked.groupBy(F.col("ip_key").alias("ip_address"), F.col("_listed._clock").alias("listed_at")).agg(
        F.count_if(F.col("_blocked") & (F.col("status") == "failure")).alias("blocked_failures"),
        F.count_if(F.col("_blocked") & (F.col("status") == "success")).alias("blocked_successes"),
    )
