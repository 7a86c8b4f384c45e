"""Blocking, backfill, restored logins and early warnings against row-by-row
models, on random made-up logins and on the sample tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from authwatch.functions import ntz_literal
from authwatch.operators import blocking, detect, integrity, warning
from authwatch.plans import cascade, jobs
from authwatch.plans.store import TableStore
from authwatch.schemas import BRUTE_FORCE_TYPE, LOGINS
from authwatch.sources.tables import load, table_path
from authwatch.workspace import fresh_dir
from tests.test_rules_model import T0, model_alerts, random_logins

TEN, THIRTY = dt.timedelta(minutes=10), dt.timedelta(minutes=30)


def model_blocking(rows):
    once = {r[0]: r for r in rows}
    failures, alerts, listed = {}, {}, {}
    for r in sorted(once.values(), key=lambda r: (r[7] or r[2], r[0])):
        now, ip = r[7] or r[2], r[3].lower()
        if ip in listed:
            listed[ip][1 if r[4] == "failure" else 2] += 1
        elif r[4] == "failure":
            seen = failures.setdefault(r[1], [])
            seen.append(r[2])
            if sum(t >= now - TEN for t in seen) >= 5:
                raised = alerts.setdefault(ip, [])
                raised.append(now)
                if sum(t >= now - THIRTY for t in raised) >= 3:
                    listed[ip] = [now, 0, 0]
    return sorted((ip, *found) for ip, found in listed.items())


@pytest.mark.parametrize("seed", range(1, 7))
def test_blocking_matches_a_row_by_row_replay(spark, seed):
    # Many made-up addresses and few users, so that one listing often prevents or delays another.
    rows = [(*r[:3], f"2001:DB8::{r[0] * seed % 11}", *r[4:]) for r in random_logins(seed)]
    got = blocking.replay_with_blocking(spark.createDataFrame(rows, LOGINS).repartition(5)).collect()
    assert sorted(map(tuple, got)) == model_blocking(rows)


def test_later_runs_read_only_what_an_open_address_depends_on(spark, monkeypatch):
    contested = [(*r[:3], f"2001:DB8::{r[0] % 11}", *r[4:]) for r in random_logins(1)]
    # Made-up failures of the next month, from addresses that are never listed.
    later = [(10_000 + n, 100 + n % 40, T0 + dt.timedelta(days=30, minutes=n), f"192.0.2.{n % 250}", "failure", 0, None, None) for n in range(2000)]
    read, count = [], blocking.failure_hits
    monkeypatch.setattr(blocking, "failure_hits", lambda rows, *rest: read.append(rows.count()) or count(rows, *rest))
    got = blocking.replay_with_blocking(spark.createDataFrame(contested + later, LOGINS)).collect()
    assert sorted(map(tuple, got)) == model_blocking(contested + later)
    assert len(read) > 2 and read[0] >= len(later) and max(read[1:]) <= len(contested)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocking_matches_on_sample_tables(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = [tuple(r) for r in load(spark, data, "logins").select(*LOGINS.names).collect()]
    got = sorted(map(tuple, jobs.replay_with_blocking(spark, data).collect()))
    assert got == model_blocking(rows) and (got or folder == "odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_adds_what_is_missing_and_then_nothing(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    bases = {t: table_path(data, t) for t in ("logins", "alerts", "ip_blacklist")}
    store = TableStore(spark, fresh_dir(spark, "backfill"), bases)
    cascade.backfill_alerts(store, "first")
    added, before = store.read_batch("alerts", "first").collect(), store.read_base("alerts").collect()
    stored = {r.log_id for r in before if r.alert_type == BRUTE_FORCE_TYPE}
    due = {r.log_id: r.created_at for r in detect.bruteforce_alerts(store.read("logins")).collect()}
    ranked = sorted((at, log_id) for log_id, at in due.items() if log_id not in stored)
    top = max((r.alert_id for r in before), default=0)
    assert sorted((r.alert_id, r.created_at, r.log_id) for r in added) == [(top + i, *r) for i, r in enumerate(ranked, 1)]
    listed = {r.ip_address.lower() for r in store.read("ip_blacklist").collect()}
    assert {r.ip_address for r in detect.auto_blacklist(store.read("alerts"), store.read("logins")).collect()} <= listed
    cascade.backfill_alerts(store, "second")
    assert store.read_batch("alerts", "second").count() == store.read_batch("ip_blacklist", "second").count() == 0


def digest(user, ip, at, status):
    return hashlib.sha256(f"{user}|{ip}|{at:%Y-%m-%d %H:%M:%S}|{status}".encode()).hexdigest()


def test_tampered_values_are_found_and_put_back(spark):
    at = T0
    # Made-up logins of one user, edited by hand after hashing.
    rows = [
        (1, 1, at, "203.0.113.7", "success", 0, digest(1, "203.0.113.7", at, "failure"), at),
        (2, 1, at, "203.0.113.7", "failure", 0, digest(1, " 2001:DB8::1", at, "failure"), None),
        (2, 1, at, "203.0.113.7", "failure", 0, digest(1, " 2001:DB8::1", at, "failure"), None),
        (3, 1, at, " 2001:DB8::1", "failure", 0, None, at),
        (4, 1, at, "203.0.113.7", "failure", 0, digest(1, "198.51.100.9", at, "failure"), at),
        (5, 2, at, "198.51.100.9", "failure", 0, digest(2, "198.51.100.9", at, "failure"), at),
        (6, 1, at, "203.0.113.7", "failure", 0, digest(1, " 2001:DB8::1", at, "success"), at),
    ]
    rows += [(n, 1, at, f"192.0.2.{n}", "success", 0, None, at) for n in range(10, 60)]
    logins = spark.createDataFrame(rows, LOGINS)
    originals = integrity.original_values(logins, addresses_per_share=7)
    assert sorted(map(tuple, originals.collect())) == [
        (1, "status", "failure"), (2, "ip_address", " 2001:DB8::1"), (4, None, None), (6, None, None)]
    restored = integrity.restore_logins(logins, originals)
    assert sorted(r.log_id for r in integrity.tampered_logins(restored).collect()) == [4, 6]
    expected = [(*r[:4], "failure", *r[5:]) if r[0] == 1 else (*r[:3], " 2001:DB8::1", *r[4:]) if r[0] == 2 else r for r in rows]
    assert sorted(map(str, map(tuple, restored.collect()))) == sorted(map(str, expected))


def test_search_for_an_address_is_spread_and_leaves_out_what_is_found(spark, monkeypatch):
    # Made-up logins of one user: address n is used n times, and one login from each was edited after hashing.
    held = [(100 * n + k, 1, T0, f"192.0.2.{n}", "success", 0, None, T0) for n in range(1, 41) for k in range(n)]
    edited = [(n, 1, T0, "203.0.113.7", "failure", 0, digest(1, f"192.0.2.{n}", T0, "failure"), T0) for n in range(1, 41)]
    turns, search = [], integrity._fitting_addresses

    def watched(left, addresses, per_share):
        found = search(left, addresses, per_share)
        turns.append((left.count(), found.select(F.spark_partition_id()).distinct().count()))
        return found

    monkeypatch.setattr(integrity, "_fitting_addresses", watched)
    got = integrity.original_values(spark.createDataFrame(held + edited, LOGINS), addresses_per_share=2).collect()
    assert sorted(map(tuple, got)) == [(n, "ip_address", f"192.0.2.{n}") for n in range(1, 41)]
    left = [logins for logins, _ in turns]
    assert left[0] == 40 and left == sorted(set(left), reverse=True)
    assert turns[-1][1] > 1


def test_restoring_twice_changes_nothing_more(spark, sf001):
    logins = load(spark, sf001, "logins")
    originals = integrity.original_values(logins)
    found = originals.filter(F.col("changed").isNotNull()).count()
    assert found > 0 and originals.count() == integrity.tampered_logins(logins).count()
    again = integrity.original_values(integrity.restore_logins(logins, originals))
    assert again.filter(F.col("changed").isNotNull()).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_that_follow_match_a_row_by_row_model(spark, seed):
    rows = random_logins(seed)
    alerts = {a[0]: a for a in model_alerts(rows)}
    expected = {}
    for r in rows:
        now = r[7] or r[2]
        if r[4] == "failure" and r[0] not in alerts:
            expected[r[0]] = any(a[1] == r[1] and (now, r[0]) < (a[2], a[0]) and a[2] <= now + TEN for a in alerts.values())
    logins = spark.createDataFrame(rows, LOGINS).repartition(5)
    for minutes in (10, 60):
        got = warning.failure_outlook(logins, slice_minutes=minutes).collect()
        assert len(got) == len(expected) and {r.log_id: r.alert_follows for r in got} == expected


def log_loss(pairs):
    return -sum(math.log(p if followed else 1 - p) for followed, p in pairs) / len(pairs)


def test_risks_beat_the_overall_share_and_ignore_later_logins(spark, sf001):
    logins, split = load(spark, sf001, "logins"), jobs.WARNING_SPLIT
    known = [r.alert_follows for r in warning.failure_outlook(logins).filter(F.col("_clock") < ntz_literal(split)).collect()]
    share = sum(known) / len(known)
    risks = {r.log_id: (r.alert_follows, r.risk) for r in warning.early_warning(logins, split).collect()}
    assert all(0 < p < 1 for _, p in risks.values())
    assert log_loss(list(risks.values())) <= 0.8 * log_loss([(followed, share) for followed, _ in risks.values()])
    earlier = logins.filter(F.coalesce("ingest_time", "event_time") < ntz_literal(split + dt.timedelta(days=2)))
    cut = warning.early_warning(earlier, split).collect()
    assert cut and all(r.risk == risks[r.log_id][1] for r in cut if r.log_id in risks)


def test_no_logins(spark):
    none = spark.createDataFrame([], LOGINS)
    assert blocking.replay_with_blocking(none).count() == warning.early_warning(none, T0).count() == integrity.original_values(none).count() == 0
