"""Structured Streaming forms of the batch jobs.

Every micro-batch is written to a ``TableStore`` under its batch id in
overwrite mode, so a micro-batch replayed after a restart replaces its own
output and nothing is lost or repeated.  The detection rules keep a few times
per user and address in Spark's state store (see ``streaming.rules``).
Ingest knows repeated rows by a table of hashes; the other streams drop repeats
with Spark's state store, without a watermark, since late rows count.

Each ``start_*`` function returns the running ``StreamingQuery``; pass
``available_now=True`` to process what is there and stop.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from authwatch.functions import half_up_ratio, lower_ip, ntz_literal
from authwatch.operators.blacklist import blacklist_additions, listed_keys
from authwatch.operators.detect import TEN_MINUTES, THIRTY_MINUTES, brute_force_rows
from authwatch.operators.ids import assign_ids
from authwatch.operators.ingest import FEED_COLUMNS, normalised_feed
from authwatch.plans import cascade
from authwatch.plans.store import TableStore
from authwatch.schemas import ALERTS, BLACKLIST_REASON, LOGIN_FEED, LOGINS
from authwatch.streaming import rules
from authwatch.workspace import settle

MATCH_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("event_time", TimestampNTZType()),
        StructField("ip_address", StringType()),
        StructField("status", StringType()),
        StructField("ingest_time", TimestampNTZType()),
        StructField("is_blacklisted", BooleanType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Exact feed repeats once, even across micro-batches.

    Collectors may deliver hours late, so there is no watermark: it would drop
    late rows, not only repeats.  The seen rows stay in the state store."""
    return feed.dropDuplicates(FEED_COLUMNS)


def _start(df: DataFrame, checkpoint: str, available_now: bool, batch_fn=None, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    if "mode" in sink:
        writer = writer.outputMode(sink.pop("mode"))
    if "path" in sink:
        writer = writer.format("parquet").option("path", sink.pop("path"))
    return writer.start()


def start_ingest(
    spark: SparkSession, feed_path: str, store: TableStore, checkpoint: str,
    available_now: bool = False, max_files: int | None = None,
) -> StreamingQuery:
    """Ingest the feed continuously: accepted rows to ``logins``, refused
    rows to ``quarantine``.  Rows delivered again count once, however late."""
    feed = read_stream(spark, feed_path, LOGIN_FEED, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        name = f"s{batch_id:012d}"
        cascade.run_batch(store, name, _new_rows(store, name, batch), alerting=False, listing=False)

    return _start(feed, checkpoint, available_now, each)


def _new_rows(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` that no earlier batch held, each once.

    ``seen_feed`` keeps a hash of every row under its time of arrival.  A
    repeated row has the same one, so only the times of this batch are read."""
    # Hashes pass over NULLs, so these are told apart by where they are.
    parts = [F.col(c) for c in FEED_COLUMNS]
    rows = settle(batch.dropDuplicates(FEED_COLUMNS).withColumn("row_hash", F.xxhash64(*parts, *(c.isNull() for c in parts))), "feed-rows")
    first, last = rows.agg(F.min("ingest_time").cast("string"), F.max("ingest_time").cast("string")).first()
    if first is None:
        return rows.drop("row_hash")
    seen = store.read("seen_feed", exclude=name).filter(F.col("ingest_time").between(ntz_literal(first), ntz_literal(last)))
    new = settle(rows.join(seen, ["ingest_time", "row_hash"], "left_anti"), "new-feed-rows")
    store.write("seen_feed", name, new)
    return new.drop("row_hash")


@contextmanager
def _keyed_state(spark: SparkSession):
    """Queries started inside use the state store that per-key state needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _stored_stream(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """What other streams write to ``table``, as a stream."""
    path = store.open_table(table)
    schema = StructType([*store.schemas[table].fields, StructField("batch", StringType())])
    return spark.readStream.schema(schema).option("basePath", path).parquet(path)


def start_alerts(
    spark: SparkSession, store: TableStore, checkpoint: str, available_now: bool = False,
    threshold: int = 5, window: timedelta = TEN_MINUTES,
) -> StreamingQuery:
    """Raise brute-force alerts continuously on the logins that
    ``start_ingest`` stores, stored history counting: each is written once, to
    ``cascade_alerts`` and ``alerts``."""
    failures = _stored_stream(spark, store, "logins").filter(F.col("status") == "failure").select(
        "user_id", "log_id", "ip_address", "event_time", "ingest_time"
    )
    history = rules.failure_history(store.read_base("logins"), threshold)

    def each(batch: DataFrame, batch_id: int) -> None:
        name = f"s{batch_id:012d}"
        raised = brute_force_rows(batch.withColumn("created_at", F.col("ingest_time")))
        numbered = assign_ids(raised, "alert_id", ["created_at", "log_id"], store.max_id("alerts", exclude=name))
        store.write("cascade_alerts", name, numbered)
        store.write("alerts", name, store.read_batch("cascade_alerts", name))

    with _keyed_state(spark):
        return _start(rules.alerting_failures(failures, history, threshold, window), checkpoint, available_now, each, mode="append")


def start_auto_blacklist(
    spark: SparkSession, store: TableStore, checkpoint: str, available_now: bool = False,
    threshold: int = 3, window: timedelta = THIRTY_MINUTES,
) -> StreamingQuery:
    """List addresses continuously from the alerts of ``start_alerts``,
    stored brute-force alerts counting.  Each address
    not already on the blacklist is listed once: recorded in
    ``stream_listings`` and appended to ``ip_blacklist`` under new ids."""
    alerts = _stored_stream(spark, store, "cascade_alerts").select("alert_id", "created_at", lower_ip().alias("ip_key"))
    history = rules.alert_history(*(store.read_base(t) for t in ("alerts", "logins", "ip_blacklist")), threshold)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Own batch names, so they never meet the ingest stream's batches.
        name = f"l{batch_id:012d}"
        store.write("stream_listings", name, batch.withColumn("reason", F.lit(BLACKLIST_REASON)))
        stored = store.read("ip_blacklist", exclude=name)
        additions = blacklist_additions(
            stored, store.read_batch("stream_listings", name), store.max_id("ip_blacklist", exclude=name)
        )
        store.write("ip_blacklist", name, additions)

    with _keyed_state(spark):
        return _start(rules.listed_addresses(alerts, history, threshold, window), checkpoint, available_now, each, mode="append")


def start_blacklist_match(
    spark: SparkSession, feed_path: str, users: DataFrame, blacklist: DataFrame, out_path: str,
    checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Flag each accepted, normalised feed row whose address is listed; the
    blacklist and users are static sides of stream-static joins."""
    feed = distinct_feed(read_stream(spark, feed_path, LOGIN_FEED))
    accepted = normalised_feed(feed, users, deduplicate=False)
    flagged = accepted.join(listed_keys(blacklist), F.col("ip_address") == F.col("_listed"), "left").select(
        "user_id", "event_time", "ip_address", "status", "ingest_time",
        F.col("_listed").isNotNull().alias("is_blacklisted"),
    )
    return _start(flagged, checkpoint, available_now, mode="append", path=out_path)


def _daily(distinct_logins: DataFrame) -> DataFrame:
    return distinct_logins.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("total_logins"),
        F.count_if(F.col("status") == "failure").alias("failures"),
        F.count_if(F.col("status") == "success").alias("successes"),
    )


def start_daily_stats(
    spark: SparkSession, logins_path: str, store: TableStore, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep per-day login figures current; a log_id seen again counts once
    (state store), a late row updates its own day.  Every trigger replaces
    ``daily_stats`` in the store with the complete result."""
    logins = read_stream(spark, logins_path, LOGINS).dropDuplicates(["log_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(
            "failure_rate_percent", half_up_ratio(F.col("failures") * 100, F.col("total_logins"), 2)
        )
        store.publish("daily_stats", out)

    return _start(_daily(logins), checkpoint, available_now, each, mode="complete")


def start_summary(
    spark: SparkSession, logins_path: str, alerts_path: str, store: TableStore, checkpoints: tuple[str, str],
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the console summary current from two streams: failure counts per
    user and per address and the number of distinct logins from the login
    stream (log ids once, via the state store), the number of alerts from
    the alert stream.  Each micro-batch adds its counts to the totals that
    the one before left; every trigger of either stream rewrites the ``summary``
    row from them (``summary_from_store`` gives the same row on demand)."""
    one_at_a_time = threading.Lock()

    def refresh() -> None:
        with one_at_a_time:
            store.publish("summary", summary_from_store(store))

    logins = read_stream(spark, logins_path, LOGINS).dropDuplicates(["log_id"])
    alerts = read_stream(spark, alerts_path, ALERTS)

    def each_login(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        counted = batch.select(
            "user_id", lower_ip().alias("ip_address"),
            F.lit(1).cast("long").alias("logins"), F.when(F.col("status") == "failure", 1).otherwise(0).cast("long").alias("failures"),
        ).unionByName(store.latest("summary_logins", before=version))
        totals = counted.groupBy("user_id", "ip_address").agg(F.sum("logins").alias("logins"), F.sum("failures").alias("failures"))
        store.publish("summary_logins", totals, version)
        refresh()

    def each_alert(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        counted = batch.select(F.lit(1).cast("long").alias("alerts")).unionByName(store.latest("summary_alerts", before=version))
        store.publish("summary_alerts", counted.agg(F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts")), version)
        refresh()

    q1 = _start(logins, checkpoints[0], available_now, each_login)
    q2 = _start(alerts, checkpoints[1], available_now, each_alert)
    return q1, q2


def summary_from_store(store: TableStore) -> DataFrame:
    """The console summary row from the totals of ``start_summary``."""
    parts = store.latest("summary_logins")
    spark = parts.sparkSession
    by_user = parts.groupBy("user_id").agg(F.sum("failures").alias("n")).filter(F.col("n") > 0)
    by_ip = parts.groupBy("ip_address").agg(F.sum("failures").alias("n")).filter(F.col("n") > 0)

    def top(counts: DataFrame, key: str):
        best = F.min(F.struct((-F.col("n")).alias("neg"), F.col(key).alias("key")))
        return counts.agg(best.getField("key")).scalar()

    return spark.range(1).select(
        F.coalesce(parts.agg(F.sum("logins")).scalar(), F.lit(0)).cast("long").alias("total_logs"),
        F.coalesce(store.latest("summary_alerts").agg(F.sum("alerts")).scalar(), F.lit(0)).cast("long").alias(
            "total_alerts"),
        F.coalesce(F.concat(F.lit("User "), top(by_user, "user_id").cast("string")), F.lit("N/A")).alias(
            "top_risky_user"),
        F.coalesce(top(by_ip, "ip_address"), F.lit("N/A")).alias("top_bad_ip"),
    )
