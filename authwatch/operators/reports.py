"""Dashboard and console reports over logins, alerts, users and blacklist.

Two rolling figures keep the names the overview views gave them although they
count logins of either status: ``rolling_fail_10min`` (logins of the user in
the ten minutes up to each login) and ``fail_count_window`` (size of the
frame of the user's last 51 logins).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions import failure_flag, half_up_ratio, lower_ip, minute_slice
from authwatch.operators.shared import SLICE_MINUTES, logins_once, recent_counts, running_totals

# Row numbers per block of one user's logins in ``fail_spike``.
BLOCK_ROWS = 8192


def security_overview(logins: DataFrame, alerts: DataFrame, users: DataFrame) -> DataFrame:
    """Each login with its user's name and every alert it raised, newest
    first (ties by log_id, then alert, so the order is repeatable); logins
    without alerts appear once with NULL alert columns, logins of unknown
    users are absent."""
    once = logins_once(logins).select("log_id", "user_id", "ip_address", "event_time", "status")
    raised = alerts.select("log_id", "alert_type", "severity", F.col("created_at").alias("alert_time"))
    return (
        once.join(raised, "log_id", "left")
        .join(users.select("user_id", "username"), "user_id")
        .select(
            "log_id", "username", "ip_address", "event_time", "status", "alert_type", "severity", "alert_time"
        )
        .orderBy(
            F.col("event_time").desc(),
            F.col("log_id").desc(),
            F.col("alert_time").desc_nulls_last(),
            F.col("alert_type").asc_nulls_last(),
            F.col("severity").asc_nulls_last(),
        )
    )


def table_counts(logins: DataFrame, alerts: DataFrame, users: DataFrame) -> DataFrame:
    """``total_logs`` (distinct log ids), ``total_alerts``, ``total_users``."""
    return logins.agg(F.count_distinct("log_id").alias("total_logs")).select(
        "total_logs",
        alerts.agg(F.count(F.lit(1))).scalar().alias("total_alerts"),
        users.agg(F.count(F.lit(1))).scalar().alias("total_users"),
    )


def daily_stats(logins: DataFrame) -> DataFrame:
    """Per event date, newest first: logins, failures, successes and the
    failure rate in percent, rounded half up to two decimals."""
    return (
        logins_once(logins)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_logins"),
            F.count_if(F.col("status") == "failure").alias("failures"),
            F.count_if(F.col("status") == "success").alias("successes"),
        )
        .withColumn(
            "failure_rate_percent", half_up_ratio(F.col("failures") * 100, F.col("total_logins"), 2)
        )
        .orderBy(F.col("day").desc())
    )


def failures_by(logins: DataFrame, key) -> DataFrame:
    """Failure counts per key (``key`` is a column name or expression named
    by its alias), one count per distinct log_id."""
    failures = logins_once(logins.filter(F.col("status") == "failure"))
    return failures.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_risky_users(logins: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` users with the most failures; ties to the smaller user_id."""
    counts = failures_by(logins, "user_id")
    return counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(k).select(
        "user_id", F.col("n").alias("fails")
    )


def top_bad_ips(logins: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` lower-cased addresses with the most failures; ties to the
    smaller address in code-point order."""
    counts = failures_by(logins, lower_ip().alias("ip_address"))
    return counts.orderBy(F.col("n").desc(), F.col("ip_address").asc()).limit(k).select(
        "ip_address", F.col("n").alias("cnt")
    )


def login_figures(logins: DataFrame) -> DataFrame:
    """One row: ``total_logs`` (distinct log ids), ``top_user`` and
    ``top_ip`` (most failures, ties to the smallest key; NULL when nothing
    failed).

    One dedupe shuffle and one grouping-sets aggregate produce the total and
    the failure counts per user and per lower-cased address together, so the
    history is scanned once; the leaders are then picked from the small
    grouped table.
    """
    once = logins_once(logins).select(
        "user_id", lower_ip().alias("ip"), (F.col("status") == "failure").alias("_failed")
    )
    grouped = once.groupingSets([[], ["user_id"], ["ip"]], "user_id", "ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_failed").alias("fails"),
        F.grouping_id().alias("g"),
    )
    def leader(level: int, key: str):
        ranked = F.struct((-F.col("fails")).alias("neg"), F.col(key).alias("key"))
        return F.min(F.when((F.col("g") == level) & (F.col("fails") > 0), ranked)).getField("key")

    return grouped.agg(
        F.coalesce(F.max(F.when(F.col("g") == 3, F.col("n"))), F.lit(0)).alias("total_logs"),
        leader(1, "user_id").alias("top_user"),
        leader(2, "ip").alias("top_ip"),
    )


def security_summary(logins: DataFrame, alerts: DataFrame) -> DataFrame:
    """Console summary: total logins, total alerts, riskiest user and worst
    address (``N/A`` when nothing failed).  Always one row."""
    return login_figures(logins).select(
        "total_logs",
        alerts.agg(F.count(F.lit(1))).scalar().alias("total_alerts"),
        F.coalesce(F.concat(F.lit("User "), F.col("top_user").cast("string")), F.lit("N/A")).alias("top_risky_user"),
        F.coalesce(F.col("top_ip"), F.lit("N/A")).alias("top_bad_ip"),
    )


def fail_trend(logins: DataFrame, window: timedelta = timedelta(minutes=10)) -> DataFrame:
    """For every login, the number of its user's logins (either status) with
    event_time in ``[event_time - window, event_time]``, same-second peers
    included.

    Peers of one second share a time slice, so the count of a login is the
    largest of its second's running counts, taken by a window on the
    partitioning already in place.
    """
    rows = logins.select("log_id", "user_id", "event_time", "status")
    peers = Window.partitionBy("user_id", "_slice", "event_time")
    return recent_counts(rows, "user_id", "event_time", "log_id", window).select(
        *rows.columns, F.max("hits").over(peers).alias("rolling_fail_10min")
    )


def fail_spike(logins: DataFrame, preceding: int = 50) -> DataFrame:
    """For every login, the size of its frame (it and up to ``preceding``
    earlier logins of its user in (event_time, log_id) order) and the failure
    share in it, rounded half up to four decimals.

    ``running_totals`` numbers each user's logins and sums their failures.  The
    numbers are cut into blocks, the end of each block is copied into the next
    one, and the failures before a frame are looked up inside the block, so no
    window holds a whole user.
    """
    size = preceding + 1
    rows = logins.select("log_id", "user_id", "event_time", "status")
    ranked = running_totals(
        rows.withColumn("_slice", minute_slice("event_time", SLICE_MINUTES)),
        ["user_id"],
        ["event_time", "log_id"],
        "_slice",
        {"_rn": F.lit(1), "_cf": failure_flag()},
        distinct_on=["log_id"],
    )
    own, last = (F.floor(n / max(BLOCK_ROWS, size)) for n in (F.col("_rn"), F.col("_rn") + size))
    blocks = ranked.withColumn("_own", own).withColumn("_block", F.explode(F.array_distinct(F.array(own, last))))
    before = F.lag("_cf", size, 0).over(Window.partitionBy("user_id", "_block").orderBy("_rn"))
    count = F.least(F.col("_rn"), F.lit(size))
    return (
        blocks.withColumn("_fails", F.col("_cf") - before)
        .filter(F.col("_own") == F.col("_block"))
        .select(
            *rows.columns,
            count.cast("long").alias("fail_count_window"),
            half_up_ratio(F.col("_fails"), count, 4).alias("avg_fail_rate"),
        )
    )


def recent_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest alerts; NULL times last, ties by alert_id descending."""
    return alerts.orderBy(F.col("created_at").desc_nulls_last(), F.col("alert_id").desc()).limit(k).select(
        "alert_id", "alert_type", "severity", "created_at"
    )


def list_blacklist(blacklist: DataFrame) -> DataFrame:
    """Every blacklist entry as stored: ``ip_address, reason, date_added``."""
    return blacklist.select("ip_address", "reason", "date_added")


def sample_users(users: DataFrame, k: int = 1, seed: int = 0) -> DataFrame:
    """A repeatable uniform pick of ``k`` accounts: users ordered by the MD5
    of ``seed:user_id``, ties by user_id."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return users.orderBy(key.asc(), F.col("user_id").asc()).limit(k).select("user_id", "username")


def register_views(logins: DataFrame, alerts: DataFrame, users: DataFrame) -> list[str]:
    """Register the four overview views as temporary views for SQL users:
    ``vw_security_overview``, ``vw_fail_trend``, ``vw_fail_spike`` and
    ``vw_daily_stats``.  Returns their names."""
    views = {
        "vw_security_overview": security_overview(logins, alerts, users),
        "vw_fail_trend": fail_trend(logins),
        "vw_fail_spike": fail_spike(logins),
        "vw_daily_stats": daily_stats(logins),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
