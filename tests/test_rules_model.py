"""The brute-force and blacklist rules against a row-by-row model, on random
made-up logins with skewed clocks, ties and repeated rows; plus plan and
time-zone checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from authwatch.operators import detect, integrity
from authwatch.plans import jobs
from authwatch.schemas import LOGINS

T0 = dt.datetime(2026, 2, 10, 12, 0, 0)


def random_logins(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for log_id in range(1, n + 1):
        user = rng.choice([1, 1, 1, 2, 3, 4])
        clock = T0 + dt.timedelta(seconds=log_id * rng.choice([0, 1, 20, 60]))
        skew = rng.choice([0, 0, 0, -3600, -300, 150, 600, 7200])
        event = clock + dt.timedelta(seconds=skew)
        ip = rng.choice(["198.51.100.23", "203.0.113.7", "203.0.113.8", "2001:DB8::1", "2001:db8::1"])
        status = "failure" if rng.random() < 0.7 else "success"
        ingest = None if rng.random() < 0.2 else clock
        event = event if ingest is not None else clock
        rows.append((log_id, user, event, ip, status, 0, None, ingest))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def model_alerts(rows, threshold=5, window=dt.timedelta(minutes=10)):
    once = {r[0]: r for r in rows}
    fails = sorted((r for r in once.values() if r[4] == "failure"), key=lambda r: ((r[7] or r[2]), r[0]))
    out = []
    for i, r in enumerate(fails):
        c = r[7] or r[2]
        hits = sum(1 for p in fails[: i + 1] if p[1] == r[1] and p[2] >= c - window)
        if hits >= threshold:
            out.append((r[0], r[1], c, r[3].lower()))
    return out


def model_listings(alerts, threshold=3, window=dt.timedelta(minutes=30)):
    ordered = sorted(alerts, key=lambda a: (a[2], a[0]))
    first = {}
    for i, a in enumerate(ordered):
        hits = sum(1 for p in ordered[: i + 1] if p[3] == a[3] and p[2] >= a[2] - window)
        if hits >= threshold and a[3] not in first:
            first[a[3]] = a[2]
    return first


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rules_match_row_by_row_model(spark, seed):
    rows = random_logins(seed)
    df = spark.createDataFrame(rows, LOGINS).repartition(5)
    expected = model_alerts(rows)
    got = sorted((r.log_id, r.user_id, r.created_at) for r in detect.bruteforce_alerts(df).collect())
    assert got == sorted((a[0], a[1], a[2]) for a in expected)
    listed = {r.ip_address: r.date_added for r in detect.auto_blacklist_from_logins(df).collect()}
    assert listed == model_listings(expected)


def test_digest_ignores_session_zone_across_dst(spark):
    # 02:30 on 2026-03-08 does not exist in New York; the digest text must keep it.
    df = spark.createDataFrame([(1, 1, dt.datetime(2026, 3, 8, 2, 30, 0), "203.0.113.7", "failure", 0, None, None),
                                (2, 1, dt.datetime(2024, 1, 1, 12, 0, 0), "203.0.113.7", "failure", 0, None, None)],
                               LOGINS)
    import hashlib

    got = {r.log_id: r.log_hash for r in integrity.with_log_hash(df).collect()}
    assert got[1] == hashlib.sha256(b"1|203.0.113.7|2026-03-08 02:30:00|failure").hexdigest()
    assert got[2] == "9aafe50f913a9e1a7b43190c6762da982bb7db666c425b4d468d061aa750e13f"


@pytest.mark.parametrize("name", ["bruteforce_alerts", "auto_blacklist_from_logins", "fail_trend", "fail_spike",
                                  "daily_stats", "security_overview", "validate_logins"])
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["bruteforce_alerts", "auto_blacklist_from_logins", "fail_trend", "fail_spike",
                                  "daily_stats", "validate_logins"])
def test_no_single_task_exchange_over_logins(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("seed", [4, 5])
def test_running_totals_ignore_partitioning_and_slicing(spark, seed):
    from pyspark.sql import functions as F

    from authwatch.functions import minute_slice
    from authwatch.operators.shared import running_totals

    rng = random.Random(seed)
    rows = [(rng.choice([1, 2, 2, 2, None]), T0 + dt.timedelta(seconds=rng.randrange(0, 20000)), i, rng.choice([-1, 1, 3]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, seq long, v long")
    expected = {}
    for k in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            total += r[3]
            expected[r[2]] = total
    for parts, minutes in ((1, 60), (7, 1), (3, 1440)):
        sliced = df.repartition(parts).withColumn("_slice", minute_slice("t", minutes))
        got = running_totals(sliced, ["k"], ["t", "seq"], "_slice", {"run": F.col("v")})
        assert {r.seq: r.run for r in got.collect()} == expected
