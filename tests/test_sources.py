"""Typed scans and sinks: declared schemas, refusal of misfit files, CSV
round trip and the day-partitioned store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from authwatch.operators.shared import logins_once
from authwatch.schemas import LOGINS
from authwatch.sources import sinks
from authwatch.sources.tables import SchemaMismatch, load, read_table


def test_scan_keeps_repeats_and_declared_types(spark, odd):
    df = load(spark, odd, "logins", check=True)
    assert df.schema == LOGINS
    import duckdb

    n = duckdb.sql(f"select count(*) from '{odd}/logins.parquet'").fetchall()[0][0]
    assert df.count() == n


def test_misfit_file_fails_naming_it(spark):
    folder = tempfile.mkdtemp(prefix="misfit-")
    bad = spark.createDataFrame([("1", 2)], "log_id string, user_id long")
    bad.write.parquet(os.path.join(folder, "logins"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, "logins", os.path.join(folder, "logins"))
    assert "part-" in str(err.value) and "log_id" in str(err.value)


def test_csv_round_trip(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    # Made-up addresses holding a comma, a quote and a line break.
    rows = [(1, 1, t, 'a,b', "failure", 0, None, None), (2, 1, t, 'say "hi"', "success", 0, None, None),
            (3, 2, t, "line\nbreak", "success", 0, None, None), (4, 2, t, " padded ", "success", 0, None, None)]
    df = spark.createDataFrame(rows, LOGINS)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    assert sinks.export_logins_csv(df, out) == 4
    back = sorted(tuple(r) for r in sinks.read_logins_csv(spark, out).collect())
    assert back == sorted((r[0], r[1], "2024-01-01 12:00:00", r[3], r[4]) for r in rows)
    assert sinks.export_logins_csv(df.filter("log_id <= 2"), out) == 2  # overwrite, not append
    back = sorted(tuple(r) for r in sinks.read_logins_csv(spark, out).collect())
    assert back == [(1, 1, "2024-01-01 12:00:00", "a,b", "failure"), (2, 1, "2024-01-01 12:00:00", 'say "hi"', "success")]
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert raw.count(b"log_id,user_id,event_time,ip_address,status\r\n") >= 1
    assert b'"say ""hi"""' in raw


def test_csv_keeps_line_breaks_and_heads_every_file(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    # Made-up addresses with each kind of line break.
    values = ["a\nb", "a\r\nb", "a\rb", "", None, "plain"]
    df = spark.createDataFrame([(i, 1, t, v, "failure", 0, None, None) for i, v in enumerate(values)], LOGINS)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    header = "log_id,user_id,event_time,ip_address,status\r\n"
    assert sinks.export_logins_csv(df.repartition(3, "log_id"), out) == len(values)
    files = [open(os.path.join(out, f), newline="").read() for f in os.listdir(out) if f.startswith("part-")]
    files = [f for f in files if f]
    assert len(files) > 1 and all(f.startswith(header) for f in files)
    fields = ['"a\nb"', '"a\r\nb"', '"a\rb"', '""', "", "plain"]
    body = "".join(f.removeprefix(header) for f in files)
    lines = [f"{i},1,2024-01-01 12:00:00,{v},failure\r\n" for i, v in enumerate(fields)]
    assert all(line in body for line in lines) and len(body) == sum(map(len, lines))
    assert sinks.export_logins_csv(df.limit(0), out) == 0
    assert "".join(open(os.path.join(out, f), newline="").read() for f in os.listdir(out) if f.startswith("part-")) == header


def test_store_by_day_replaces_only_present_days(spark, sf0001):
    logins = logins_once(load(spark, sf0001, "logins"))
    out = os.path.join(tempfile.mkdtemp(prefix="days-"), "t")
    sinks.store_logins_by_day(logins, out)
    first_day = logins.select(F.min(F.to_date("event_time"))).first()[0]
    sinks.store_logins_by_day(logins.filter(F.to_date("event_time") == F.lit(first_day)), out)
    back = sinks.read_logins_by_day(spark, out)
    assert back.count() == logins.count()
    assert back.filter(F.col("day") != F.to_date("event_time")).count() == 0


def test_file_missing_a_column_fails_instead_of_yielding_nulls(spark):
    folder = tempfile.mkdtemp(prefix="missing-")
    short = spark.createDataFrame([(1, 2)], "user_id long, event_time long").select("user_id")
    short.write.parquet(os.path.join(folder, "login_feed"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, "login_feed", os.path.join(folder, "login_feed"))
    assert "missing" in str(err.value) and "part-" in str(err.value)


def test_jobs_refuse_a_table_without_a_declared_column(spark):
    folder = tempfile.mkdtemp(prefix="short-")
    spark.createDataFrame([], LOGINS).drop("ingest_time").write.parquet(os.path.join(folder, "logins.parquet"))
    with pytest.raises(SchemaMismatch, match="ingest_time"):
        load(spark, folder, "logins")
