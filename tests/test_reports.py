"""Report operators on small hand-built tables, including edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from authwatch.operators import reports
from authwatch.plans import jobs
from authwatch.schemas import ALERTS, LOGINS, USERS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def logins_df(spark, rows):
    """rows: (log_id, user_id, seconds after T0, ip, status)."""
    data = [
        (lid, uid, T0 + dt.timedelta(seconds=s), ip, st, 0, None, None) for lid, uid, s, ip, st in rows
    ]
    return spark.createDataFrame(data, LOGINS)


def test_fail_trend_counts_peers_and_both_edges(spark):
    df = logins_df(spark, [(1, 7, 0, "a", "success"), (2, 7, 0, "a", "failure"), (3, 7, 600, "a", "failure"),
                           (4, 7, 601, "a", "success")])
    got = {r.log_id: r.rolling_fail_10min for r in reports.fail_trend(df).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 2}


def test_fail_spike_frame_of_51(spark):
    rows = [(1, 3, 0, "a", "failure")] + [(i, 3, i, "a", "success") for i in range(2, 53)]
    got = {r.log_id: (r.fail_count_window, r.avg_fail_rate) for r in reports.fail_spike(logins_df(spark, rows)).collect()}
    assert got[1] == (1, 1.0)
    assert got[51] == (51, 0.0196)
    assert got[52] == (51, 0.0)


def test_daily_rate_rounds_half_up_exactly(spark):
    rows = [(i, 1, i, "a", "failure" if i <= 23 else "success") for i in range(1, 161)]
    row = reports.daily_stats(logins_df(spark, rows)).collect()[0]
    assert (row.total_logins, row.failures, row.successes, row.failure_rate_percent) == (160, 23, 137, 14.38)


def test_summary_on_empty_tables(spark):
    empty_logins = spark.createDataFrame([], LOGINS)
    empty_alerts = spark.createDataFrame([], ALERTS)
    row = reports.security_summary(empty_logins, empty_alerts).collect()
    assert [tuple(r) for r in row] == [(0, 0, "N/A", "N/A")]
    counts = reports.table_counts(empty_logins, empty_alerts, spark.createDataFrame([], USERS)).collect()
    assert [tuple(r) for r in counts] == [(0, 0, 0)]


def test_overview_repeats_login_per_alert(spark):
    logins = logins_df(spark, [(i, 1, 0, "a", "failure") for i in range(1, 8)])
    alerts = spark.createDataFrame(
        [(1, 5, "Brute Force Login Attempt", "high", "d", T0), (2, 6, "Brute Force Login Attempt", "high", "d", T0),
         (3, 7, "Brute Force Login Attempt", "high", "d", T0), (4, 7, "Brute Force (Scan)", "medium", "d", T0)],
        ALERTS,
    )
    users = spark.createDataFrame([(1, "alice", "h")], USERS)
    rows = reports.security_overview(logins, alerts, users).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.log_id == 7) == 2
    assert sum(1 for r in rows if r.alert_type is None) == 4


def test_half_up_ratio_is_exact(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    from authwatch.functions import half_up_ratio

    pairs = [(f, n) for n in range(1, 400, 7) for f in range(0, n + 1, 3)] + [
        (23, 160), (1, 51), (1, 8), (5, 16), (333_351, 1_000_003), (29_412_510, 50_000_017)]
    df = spark.createDataFrame(pairs, "f long, n long")
    got = df.select("f", "n", half_up_ratio(F.col("f") * 100, F.col("n"), 2).alias("pct"),
                    half_up_ratio(F.col("f"), F.col("n"), 4).alias("rate")).collect()

    def exact(num, den, scale):
        q = Decimal(Fraction(num, den).numerator) / Decimal(Fraction(num, den).denominator)
        return float(q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))

    for r in got:
        assert r.pct == exact(100 * r.f, r.n, 2), (r.f, r.n, r.pct)
        assert r.rate == exact(r.f, r.n, 4), (r.f, r.n, r.rate)


@pytest.mark.parametrize("preceding", [2, 50])
def test_fail_spike_across_block_ends(spark, sf0001, monkeypatch, preceding):
    from authwatch.sources.tables import load

    logins = load(spark, sf0001, "logins")
    whole = sorted(map(tuple, reports.fail_spike(logins, preceding).collect()))
    monkeypatch.setattr(reports, "BLOCK_ROWS", 3)
    assert sorted(map(tuple, reports.fail_spike(logins, preceding).collect())) == whole


@pytest.mark.parametrize("name", ["fail_trend", "bruteforce_alerts_event_clock"])
def test_one_clock_counts_shuffle_once(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
