"""Ingest, id assignment, sign-ups and the cascade: laws of their results,
checked on the test tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from authwatch.operators import ids, ingest
from authwatch.plans import cascade, jobs
from authwatch.plans.store import TableStore
from authwatch.workspace import fresh_dir
from authwatch.schemas import USER_SIGNUPS, USERS
from authwatch.sources.tables import load, table_path


def _max_log_id(spark, d):
    return load(spark, d, "logins").agg(F.max("log_id")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_ids_and_partition_with_quarantine(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    feed, users, logins = load(spark, d, "login_feed"), load(spark, d, "users"), load(spark, d, "logins")
    accepted = ingest.ingest_login_feed(feed, logins, users).collect()
    refused = ingest.quarantine_login_feed(feed, users).collect()
    distinct = feed.dropDuplicates().count()
    assert len(accepted) + len(refused) == distinct
    top = _max_log_id(spark, d)
    got = sorted(r.log_id for r in accepted)
    assert got == list(range(top + 1, top + 1 + len(accepted)))
    by_time = sorted(accepted, key=lambda r: (r.ingest_time, r.log_id))
    assert [r.log_id for r in by_time] == sorted(r.log_id for r in by_time)
    assert all(r.event_time.microsecond == 0 for r in accepted)
    assert all(r.status in ("success", "failure") and r.ip_address == r.ip_address.strip().lower() for r in accepted)
    assert all(r.reasons for r in refused)


def test_assign_ids_dense_and_ordered_under_any_partitioning(spark):
    t0 = dt.datetime(2026, 3, 1)
    # Many equal times (a burst) and spread times.
    rows = [(i, t0 + dt.timedelta(seconds=(0 if i < 300 else i))) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    for parts in (1, 7):
        got = ids.assign_ids(df.repartition(parts), "id", ["t"], 100).collect()
        assert sorted(r.id for r in got) == list(range(101, 1101))
        ordered = sorted(got, key=lambda r: r.id)
        assert [r.t for r in ordered] == sorted(r.t for r in got)


def test_whole_second_rounds_half_up(spark):
    from authwatch.functions import whole_second

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12, 0, 0, 499000),), (dt.datetime(2024, 1, 1, 12, 0, 0, 500000),),
         (dt.datetime(2024, 12, 31, 23, 59, 59, 600000),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(whole_second("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 12, 0, 0), dt.datetime(2024, 1, 1, 12, 0, 1), dt.datetime(2025, 1, 1, 0, 0, 0)]


def test_register_users_collation_and_order(spark):
    users = spark.createDataFrame([(1, "straße", "h"), (5, "Olaf", "h")], USERS)
    t = dt.datetime(2026, 3, 1)
    signups = spark.createDataFrame(
        [(1, "STRASSE", "h", t), (2, "olaf", "h", t), (3, "ewa", "h", t), (4, "EWA", "h", t),
         (5, "émile", "h", t), (6, "émile", "h", t), (7, "x" * 51, "h", t), (8, None, "h", t),
         (9, "zoe ", None, t), (10, "zoe ", "h", t), (11, "zoe", "h", t)],
        USER_SIGNUPS,
    )
    got = [tuple(r) for r in ingest.register_users(users, signups).orderBy("signup_id").collect()]
    assert got == [(3, 6, "ewa", "h"), (5, 7, "émile", "h"), (10, 8, "zoe ", "h"), (11, 9, "zoe", "h")]
    reasons = {r.signup_id: r.reason for r in ingest.refused_signups(users, signups).collect()}
    assert reasons == {1: "name_taken", 2: "name_taken", 4: "name_repeated", 6: "name_repeated",
                       7: "username_length", 8: "username_missing", 9: "password_missing"}


def test_replay_equals_one_batch_and_resumes(spark, sf001):
    one = jobs.detect_cascade(spark, sf001).drop("log_id").collect()
    bases = {t: table_path(sf001, t) for t in ("users", "logins", "alerts", "ip_blacklist")}
    store = TableStore(spark, fresh_dir(spark, "replay-test"), bases)
    feed = load(spark, sf001, "login_feed")
    first_day = feed.select(F.min(F.to_date("ingest_time"))).first()[0].isoformat()
    cascade.run_batch(store, first_day, feed.filter(F.to_date("ingest_time") == F.lit(first_day).cast("date")))
    # A stopped run: the first day is finished, the rest is resumed.
    replayed = cascade.replay_detection_batches(store, feed).drop("log_id").collect()
    assert sorted(map(tuple, replayed)) == sorted(map(tuple, one))
    assert len(one) > 0


def test_rerunning_a_batch_adds_nothing_twice(spark, sf0001):
    bases = {t: table_path(sf0001, t) for t in ("users", "logins", "alerts", "ip_blacklist")}
    store = TableStore(spark, fresh_dir(spark, "rerun-test"), bases)
    feed = load(spark, sf0001, "login_feed")
    first = sorted(map(tuple, cascade.run_batch(store, "b1", feed).collect()))
    sizes = {t: store.read(t).count() for t in ("logins", "alerts", "ip_blacklist", "quarantine")}
    again = sorted(map(tuple, cascade.run_batch(store, "b1", feed).collect()))
    assert again == first
    assert {t: store.read(t).count() for t in sizes} == sizes


def test_refused_signups_cover_the_rest(spark, sf001):
    users, signups = load(spark, sf001, "users"), load(spark, sf001, "user_signups")
    accepted = {r.signup_id for r in ingest.register_users(users, signups).collect()}
    refused = {r.signup_id for r in ingest.refused_signups(users, signups).collect()}
    assert not accepted & refused
    assert accepted | refused == {r.signup_id for r in signups.collect()}


def test_ids_of_one_busy_time_have_no_gaps(spark):
    df = spark.range(50_000).select("id", F.lit(dt.datetime(2026, 3, 1)).alias("t"))
    got = ids.assign_ids(df, "n", ["t"], 10).select("n").collect()
    assert sorted(r.n for r in got) == list(range(11, 50_011))
