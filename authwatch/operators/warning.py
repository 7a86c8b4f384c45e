"""Early warning: how likely a failed login is soon followed by a brute-force alert.

The estimate is a table of shares learned from earlier logins.  Failures fall
into a few hundred cells by what is known when they arrive: how many failures
of the user count just then, how long ago the last one came, and whether the
sender's clock runs ahead.  A cell's share leans on the share of its failure
count, and that on the share of all, so that rare cells give sound estimates.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions import clock, interval, minute_slice, ntz_literal
from authwatch.operators.detect import TEN_MINUTES, failure_hits
from authwatch.operators.shared import SLICE_MINUTES
from authwatch.workspace import settle

FEATURES = ["hits", "pause", "ahead"]
# Failures that the share of the next wider group counts for in a cell.
PRIOR_WEIGHT = 5.0


def failure_outlook(
    logins: DataFrame, threshold: int = 5, window: timedelta = TEN_MINUTES, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Failures that raise no alert: ``log_id, _clock``, the features, and
    ``alert_follows``, whether a later arrival of the user raises one within ``window``.

    ``hits`` is the count that the brute-force rule compares with ``threshold``;
    ``pause`` is the binary order of magnitude of the seconds since the user's
    last failure, or -1 if none came within ``window``.  A failure near the edge
    of a time slice is copied into the neighbouring one, so each slice is
    read alone.
    """
    width = max(slice_minutes, ceil(window / timedelta(minutes=1)))
    failures = logins.filter(F.col("status") == "failure").select("log_id", "user_id", "event_time", clock().alias("_clock"))
    own = minute_slice("_clock", width)
    near = F.array_distinct(F.array(own, *[minute_slice(t, width) for t in (F.col("_clock") - interval(window), F.col("_clock") + interval(window))]))
    newest_first = Window.partitionBy("user_id", "_slice").orderBy(F.desc("_clock"), F.desc("log_id"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    pause = (F.col("_clock") - F.col("_before")).cast("interval second").cast("long")
    return (
        failure_hits(failures, window, slice_minutes)
        .withColumn("_slice", F.explode(near))
        .withColumn("_before", F.lead("_clock").over(newest_first))
        .withColumn("_alert", F.min(F.when(F.col("hits") >= threshold, F.col("_clock"))).over(later))
        .filter((F.col("_slice") == own) & (F.col("hits") < threshold))
        .select(
            "log_id", "_clock", "hits",
            F.when(F.col("_before") + interval(window) >= F.col("_clock"), F.floor(F.log2(pause + 1))).otherwise(-1).alias("pause"),
            (F.col("event_time") > F.col("_clock")).alias("ahead"),
            F.coalesce(F.col("_alert") <= F.col("_clock") + interval(window), F.lit(False)).alias("alert_follows"),
        )
    )


def early_warning(logins: DataFrame, split: datetime, threshold: int = 5, window: timedelta = TEN_MINUTES) -> DataFrame:
    """``log_id, alert_follows, risk`` for each failure from ``split`` on that
    raises no alert itself.

    ``risk`` is the estimated probability that ``alert_follows`` is true.  It is
    learned from failures at least ``window`` before ``split``, whose outcome
    was known by then, and uses nothing that arrived after the failure itself.
    """
    outlook = settle(failure_outlook(logins, threshold, window), "failure-outlook")
    known = outlook.filter(F.col("_clock") < ntz_literal(split) - interval(window))
    cells = settle(known.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.count_if("alert_follows").alias("yes")), "alert-shares")
    n, yes = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("yes"), F.lit(0))).first()
    by_hits = cells.groupBy("hits").agg(F.sum("n").alias("n_hits"), F.sum("yes").alias("yes_hits"))

    def share(suffix: str, wider):
        seen, followed = (F.coalesce(F.col(c + suffix), F.lit(0)) for c in ("n", "yes"))
        return (followed + PRIOR_WEIGHT * wider) / (seen + PRIOR_WEIGHT)

    return (
        outlook.filter(F.col("_clock") >= ntz_literal(split))
        .join(by_hits, "hits", "left")
        .join(cells, FEATURES, "left")
        .select("log_id", "alert_follows", share("", share("_hits", F.lit((yes + 1) / (n + 2)))).alias("risk"))
    )
