"""Streams equal their batch forms on the same tables."""

from __future__ import annotations

from authwatch.plans import cascade, jobs
from authwatch.sources.tables import load


def test_stream_alerts_and_listings_equal_the_batch_cascade(spark, sf001):
    store = jobs._store(spark, sf001, "stream-vs-batch")
    batch_alerts = cascade.run_batch(store, "feed", load(spark, sf001, "login_feed")).collect()
    batch_listed = {(r.ip_address, r.date_added) for r in store.read_written("ip_blacklist").collect()}
    streamed_alerts = jobs.stream_bruteforce_alerts(spark, sf001).collect()
    streamed_listed = {(r.ip_address, r.date_added) for r in jobs.stream_auto_blacklist(spark, sf001).collect()}
    assert sorted(map(tuple, streamed_alerts)) == sorted(map(tuple, batch_alerts))
    assert streamed_listed == batch_listed
    assert batch_alerts and batch_listed


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    streamed = {tuple(r) for r in jobs.stream_ingest_logins(spark, sf001).collect()}
    batch = {tuple(r) for r in jobs.ingest_login_feed(spark, sf001).collect()}
    assert streamed == batch and batch


def test_streams_resume_from_checkpoint_without_loss_or_repeats(spark, sf001):
    """Land the feed as one file per ingest day, stream the first days, stop,
    land the rest and restart from the same checkpoints."""
    import os

    from pyspark.sql import functions as F

    from authwatch.operators import ingest, reports
    from authwatch.workspace import fresh_dir
    from authwatch.streaming import jobs as streams

    feed = load(spark, sf001, "login_feed")
    days = [r[0] for r in feed.select(F.to_date("ingest_time").alias("d")).distinct().orderBy("d").collect()]
    landing = fresh_dir(spark, "landing")

    def land(day):
        part = feed.filter(F.to_date("ingest_time") == F.lit(day)).orderBy("ingest_time").coalesce(1)
        part.write.parquet(os.path.join(landing, f"day={day.isoformat()}"))

    store = jobs._store(spark, sf001, "resume")
    ingest_ckpt, daily_ckpt, alert_ckpt, listing_ckpt = (fresh_dir(spark, f"ckpt-{i}") for i in range(4))
    logins_src = os.path.join(store.root, "logins")

    def run_all():
        q = streams.start_ingest(spark, landing, store, ingest_ckpt, available_now=True, max_files=1)
        q.awaitTermination()
        for start, ckpt in ((streams.start_alerts, alert_ckpt), (streams.start_auto_blacklist, listing_ckpt)):
            start(spark, store, ckpt, available_now=True).awaitTermination()
        q = streams.start_daily_stats(spark, logins_src, store, daily_ckpt, available_now=True)
        q.awaitTermination()

    for day in days[:2]:
        land(day)
    run_all()
    for day in days[2:]:
        land(day)
    run_all()
    run_all()  # nothing new: must change nothing

    streamed = {tuple(r) for r in store.read_written("logins").drop("log_id").collect()}
    batch = {tuple(r) for r in ingest.ingest_login_feed(
        feed, load(spark, sf001, "logins"), load(spark, sf001, "users")).drop("log_id").collect()}
    assert streamed == batch
    ids = [r.log_id for r in store.read_written("logins").collect()]
    assert len(ids) == len(set(ids)) == len(batch)
    alerts = sorted(map(tuple, store.read_written("cascade_alerts").select(*cascade.CASCADE_COLUMNS).drop("log_id").collect()))
    one = sorted(map(tuple, jobs.detect_cascade(spark, sf001).drop("log_id").collect()))
    assert alerts == one
    listed = sorted(map(tuple, store.read_written("stream_listings").collect()))
    assert listed and listed == sorted(map(tuple, jobs.stream_auto_blacklist(spark, sf001).collect()))
    daily = {tuple(r) for r in store.latest("daily_stats").collect()}
    expected = {tuple(r) for r in reports.daily_stats(store.read_written("logins")).collect()}
    assert daily == expected


def test_stream_listings_reach_the_blacklist_and_summary_sink(spark, sf001):
    from authwatch.operators import reports
    from authwatch.workspace import fresh_dir
    from authwatch.sources.tables import stream_path
    from authwatch.streaming import jobs as streams

    store = jobs._store(spark, sf001, "listing-sink")
    q = streams.start_ingest(spark, stream_path(sf001, "login_feed"), store, fresh_dir(spark, "c1"),
                             available_now=True)
    q.awaitTermination()
    streams.start_alerts(spark, store, fresh_dir(spark, "c5"), available_now=True).awaitTermination()
    q = streams.start_auto_blacklist(spark, store, fresh_dir(spark, "c2"), available_now=True)
    q.awaitTermination()
    listed = {r.ip_address for r in store.read_written("stream_listings").collect()}
    added = store.read_written("ip_blacklist").collect()
    assert listed and {r.ip_address for r in added} == listed
    top = load(spark, sf001, "ip_blacklist").agg({"ip_id": "max"}).first()[0]
    assert sorted(r.ip_id for r in added) == list(range(top + 1, top + 1 + len(added)))

    summary_store = jobs._store(spark, sf001, "summary-sink")
    for q in streams.start_summary(spark, stream_path(sf001, "logins"), stream_path(sf001, "alerts"),
                                   summary_store, (fresh_dir(spark, "c3"), fresh_dir(spark, "c4")), available_now=True):
        q.awaitTermination()
    written = summary_store.latest("summary").collect()
    expected = reports.security_summary(load(spark, sf001, "logins"), load(spark, sf001, "alerts")).collect()
    assert len(written) == 1 and written[0].top_risky_user == expected[0].top_risky_user
    assert written[0].total_logs == expected[0].total_logs


def test_blacklist_match_stream_keeps_one_dedupe_state(spark, sf001):
    from authwatch.sources.tables import stream_path
    from authwatch.streaming import jobs as streams
    from authwatch.workspace import fresh_dir

    q = streams.start_blacklist_match(
        spark, stream_path(sf001, "login_feed"), load(spark, sf001, "users"), load(spark, sf001, "ip_blacklist"),
        fresh_dir(spark, "match-out"), fresh_dir(spark, "match-ckpt"), available_now=True)
    q.awaitTermination()
    plan = q.lastProgress["stateOperators"]
    assert [op["operatorName"] for op in plan] == ["dedupe"]


def test_late_files_lose_nothing_and_repeats_count_once(spark, sf0001):
    """Rows made up for the test: the second file is hours late, the third repeats a row of the first."""
    from datetime import datetime, timedelta

    from authwatch.schemas import LOGIN_FEED
    from authwatch.streaming import jobs as streams
    from authwatch.workspace import fresh_dir

    user = load(spark, sf0001, "users").first().user_id
    start = datetime(2026, 3, 2, 12)
    rows = [(user, start + timedelta(minutes=m), "192.0.2.7", "success", start + timedelta(minutes=m)) for m in range(3)]
    late = [(u, e - timedelta(hours=9), ip, s, i - timedelta(hours=9)) for u, e, ip, s, i in rows]
    landing, store = fresh_dir(spark, "landing"), jobs._store(spark, sf0001, "late")
    checkpoint = fresh_dir(spark, "ckpt-late")
    for number, part in enumerate((rows, late, [rows[1]])):
        spark.createDataFrame(part, LOGIN_FEED).coalesce(1).write.parquet(f"{landing}/file={number}")
        streams.start_ingest(spark, landing, store, checkpoint, available_now=True).awaitTermination()
    stored = sorted(r.event_time for r in store.read_written("logins").collect())
    assert stored == sorted(r[1] for r in [*rows, *late])


def test_summary_follows_alerts_without_new_logins(spark, sf0001):
    from authwatch.streaming import jobs as streams
    from authwatch.workspace import fresh_dir

    logins, alerts = fresh_dir(spark, "logins"), fresh_dir(spark, "alerts")
    load(spark, sf0001, "logins").write.parquet(logins)
    some = load(spark, sf0001, "alerts")
    store = jobs._store(spark, sf0001, "summary")
    checkpoints = fresh_dir(spark, "ckpt-l"), fresh_dir(spark, "ckpt-a")
    for expected in (some.count(), 2 * some.count()):
        some.write.mode("append").parquet(alerts)
        for query in streams.start_summary(spark, logins, alerts, store, checkpoints, available_now=True):
            query.awaitTermination()
        assert store.latest("summary").first().total_alerts == expected


def test_summary_totals_grow_with_keys_not_batches(spark, sf0001):
    from authwatch.sources.tables import stream_path
    from authwatch.streaming import jobs as streams
    from authwatch.workspace import fresh_dir

    logins, store = fresh_dir(spark, "logins"), jobs._store(spark, sf0001, "summary-totals")
    checkpoints = fresh_dir(spark, "ckpt-l"), fresh_dir(spark, "ckpt-a")
    once = load(spark, sf0001, "logins").dropDuplicates(["log_id"]).persist()
    for part in range(3):
        once.filter(f"log_id % 3 = {part}").write.mode("append").parquet(logins)
        for query in streams.start_summary(spark, logins, stream_path(sf0001, "alerts"), store, checkpoints, available_now=True):
            query.awaitTermination()
    totals = store.latest("summary_logins")
    assert totals.count() == once.selectExpr("user_id", "lower(ip_address)").distinct().count()
    assert totals.agg({"logins": "sum"}).first()[0] == once.count()
