"""Runnable jobs: ``job(spark, data_dir)`` reads the tables from ``data_dir``
(one ``<table>.parquet`` per table) and returns the job's result.

Parameters that a job takes from its operator keep the operator's defaults;
the clock of one-off scans defaults to the start of the live feed,
2026-03-01 00:00:00.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authwatch.operators import attacks, blacklist, blocking, detect, heavy_hitters, ingest, integrity, maintenance, migrate, reports, warning
from authwatch.operators.shared import logins_once
from authwatch.plans import cascade
from authwatch.plans.store import TableStore
from authwatch.workspace import fresh_dir, settle
from authwatch.sources import sinks
from authwatch.sources.tables import load, read_table, stream_path, table_path
from authwatch.streaming import jobs as streams

SCAN_CLOCK = datetime(2026, 3, 1, 0, 0, 0)
# Risks are learned from the logins before this time and given for those after it.
WARNING_SPLIT = datetime(2026, 2, 22, 0, 0, 0)


def bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force alerts over the stored history, two clocks."""
    return detect.bruteforce_alerts(load(spark, data_dir, "logins"))


def bruteforce_alerts_event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force alerts over the stored history, event time as the clock."""
    return detect.bruteforce_alerts_event_clock(load(spark, data_dir, "logins"))


def auto_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed by the stored brute-force alerts."""
    return detect.auto_blacklist(load(spark, data_dir, "alerts"), load(spark, data_dir, "logins"))


def auto_blacklist_from_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed by alerts raised afresh from the history."""
    return detect.auto_blacklist_from_logins(load(spark, data_dir, "logins"))


def scan_failed_logins(spark: SparkSession, data_dir: str, as_of: datetime = SCAN_CLOCK) -> DataFrame:
    """The manual failure scan at ``as_of``: append its alerts to alerts
    and return the scan rows."""
    found = settle(detect.scan_failed_logins(load(spark, data_dir, "logins"), as_of), "scan-rows")
    _append_scan_alerts(spark, data_dir, "scan", found, as_of)
    return found


def _append_scan_alerts(spark: SparkSession, data_dir: str, name: str, found: DataFrame, as_of: datetime) -> None:
    store = _store(spark, data_dir, name)
    offered = found.select(*detect.ALERT_COLUMNS[:-1], "created_at").drop("user_id")
    store.write("alerts", name, ingest.numbered_alerts(store.read("alerts"), offered, as_of))


def recent_failures(spark: SparkSession, data_dir: str, as_of: datetime = SCAN_CLOCK) -> DataFrame:
    """Failures from ten minutes before ``as_of`` on."""
    return detect.recent_failures(load(spark, data_dir, "logins"), as_of)


def scheduled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure scan at every recorded scan time: append its alerts to
    alerts and return the scan rows."""
    found = settle(detect.scheduled_scans(load(spark, data_dir, "scan_runs"), load(spark, data_dir, "logins")), "scan-rows")
    _append_scan_alerts(spark, data_dir, "scheduled_scans", found, SCAN_CLOCK)
    return found


def spray_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that fail on many accounts in a short time."""
    return attacks.spray_attacks(load(spark, data_dir, "logins"))


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force alerts gathered into incidents, with the break-ins."""
    return attacks.attack_incidents(load(spark, data_dir, "logins"))


def replay_with_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """What blocking each address once it is listed would have stopped."""
    return blocking.replay_with_blocking(load(spark, data_dir, "logins"))


def early_warning(spark: SparkSession, data_dir: str, split: datetime = WARNING_SPLIT) -> DataFrame:
    """For each failure from ``split`` on, how likely an alert soon follows,
    learned from the logins before."""
    return warning.early_warning(load(spark, data_dir, "logins"), split)


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the brute-force alerts that the history should have raised but
    did not, and list the addresses that then qualify; return the new alerts."""
    store = _store(spark, data_dir, "backfill")
    cascade.backfill_alerts(store)
    return store.read_written("alerts")


# --- integrity ------------------------------------------------------------


def with_log_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed digest of every stored login."""
    return integrity.with_log_hash(load(spark, data_dir, "logins"))


def verify_log_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored digests checked against the recomputed ones."""
    return integrity.verify_log_hash(load(spark, data_dir, "logins"))


def tampered_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins edited after they were hashed."""
    return integrity.tampered_logins(load(spark, data_dir, "logins"))


def restore_tampered_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logins with tampered values put back; return what was
    changed in each tampered login."""
    logins = load(spark, data_dir, "logins")
    originals = settle(integrity.original_values(logins), "original-values")
    store = TableStore(spark, fresh_dir(spark, "restored"))
    store.write("logins", "restored", integrity.restore_logins(logins, originals))
    return originals


def validate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules of the stored logins."""
    return integrity.validate_logins(load(spark, data_dir, "logins"))


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules of the accounts."""
    return integrity.validate_users(load(spark, data_dir, "users"))


def validate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules of the stored alerts."""
    return integrity.validate_alerts(load(spark, data_dir, "alerts"))


def validate_ip_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules of the blacklist."""
    return integrity.validate_ip_blacklist(load(spark, data_dir, "ip_blacklist"))


def validate_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage rules checked on the raw feed."""
    return integrity.validate_login_feed(load(spark, data_dir, "login_feed"))


def validate_user_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules checked on the sign-up requests."""
    return integrity.validate_user_signups(load(spark, data_dir, "user_signups"))


def duplicate_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login ids stored more than once."""
    return integrity.duplicate_log_ids(load(spark, data_dir, "logins"))


def duplicate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing a name under the case- and accent-blind comparison."""
    return integrity.duplicate_usernames(load(spark, data_dir, "users"))


def duplicate_blacklist_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed more than once."""
    return integrity.duplicate_blacklist_ips(load(spark, data_dir, "ip_blacklist"))


def orphan_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins of users that no longer exist."""
    return integrity.orphan_logins(load(spark, data_dir, "logins"), load(spark, data_dir, "users"))


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts pointing at missing logins."""
    return integrity.orphan_alerts(load(spark, data_dir, "alerts"), load(spark, data_dir, "logins"))


# --- storage --------------------------------------------------------------


def dedupe_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logins with repeated loads removed; return the written table."""
    target = fresh_dir(spark, "dedupe_logins")
    sinks.write_parquet(integrity.dedupe_logins(load(spark, data_dir, "logins")), target)
    return read_table(spark, "logins", target)


def store_logins_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by event date; return the written table."""
    target = fresh_dir(spark, "logins_by_day")
    sinks.store_logins_by_day(logins_once(load(spark, data_dir, "logins")), target)
    return sinks.read_logins_by_day(spark, target)


def export_logins_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logins (one record per log_id) as CSV; return the records
    read back."""
    target = fresh_dir(spark, "logins_csv")
    sinks.export_logins_csv(logins_once(load(spark, data_dir, "logins")), target)
    return sinks.read_logins_csv(spark, target)


# --- reports --------------------------------------------------------------


def security_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins with user names and alerts, newest first."""
    return reports.security_overview(
        load(spark, data_dir, "logins"), load(spark, data_dir, "alerts"), load(spark, data_dir, "users")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of logins, alerts and users."""
    return reports.table_counts(
        load(spark, data_dir, "logins"), load(spark, data_dir, "alerts"), load(spark, data_dir, "users")
    )


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day login figures."""
    return reports.daily_stats(load(spark, data_dir, "logins"))


def security_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console summary."""
    return reports.security_summary(load(spark, data_dir, "logins"), load(spark, data_dir, "alerts"))


def fail_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling ten-minute login counts per user."""
    return reports.fail_trend(load(spark, data_dir, "logins"))


def fail_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame size and failure share over each user's last 51 logins."""
    return reports.fail_spike(load(spark, data_dir, "logins"))


def blacklisted_attempts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins from listed addresses per day, in all and after listing."""
    return blacklist.blacklisted_attempts_by_day(load(spark, data_dir, "logins"), load(spark, data_dir, "ip_blacklist"))


def top_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most failures."""
    return reports.top_risky_users(load(spark, data_dir, "logins"))


def top_bad_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address with the most failures."""
    return reports.top_bad_ips(load(spark, data_dir, "logins"))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest alerts."""
    return reports.recent_alerts(load(spark, data_dir, "alerts"))


def list_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """All blacklist entries."""
    return reports.list_blacklist(load(spark, data_dir, "ip_blacklist"))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable pick of one account."""
    return reports.sample_users(load(spark, data_dir, "users"))


def approx_top_bad_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten addresses by failures."""
    return heavy_hitters.approx_top_bad_ips(load(spark, data_dir, "logins"))


def approx_top_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten users by failures."""
    return heavy_hitters.approx_top_risky_users(load(spark, data_dir, "logins"))


# --- ingest, appends and blacklist ---------------------------------------


def _store(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """A new store whose bases are the tables of ``data_dir``."""
    bases = {t: table_path(data_dir, t) for t in ("users", "logins", "alerts", "ip_blacklist")}
    return TableStore(spark, fresh_dir(spark, name), bases)


def assign_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows numbered in ingest order after the stored log ids."""
    return ingest.assign_log_ids(load(spark, data_dir, "login_feed"), load(spark, data_dir, "logins"))


def quarantine_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refused feed rows to a quarantine table; return it."""
    store = _store(spark, data_dir, "quarantine")
    store.write("quarantine", "feed", ingest.quarantine_login_feed(
        load(spark, data_dir, "login_feed"), load(spark, data_dir, "users")))
    return store.read("quarantine")


def ingest_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted feed rows to logins and quarantine the rest;
    return the appended rows."""
    store = _store(spark, data_dir, "ingest")
    cascade.store_feed(store, "feed", load(spark, data_dir, "login_feed"))
    return store.read_batch("logins", "feed")


def append_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted feed rows to logins; return the whole table."""
    store = _store(spark, data_dir, "append_logins")
    feed, users = load(spark, data_dir, "login_feed"), load(spark, data_dir, "users")
    store.write("logins", "feed", ingest.ingest_login_feed(feed, store.read("logins"), users))
    return logins_once(store.read("logins"))


def append_alerts(spark: SparkSession, data_dir: str, as_of: datetime = SCAN_CLOCK) -> DataFrame:
    """Append brute-force alerts over the history (offered without a
    creation time) to the stored alerts; return the whole table."""
    store = _store(spark, data_dir, "append_alerts")
    offered = detect.bruteforce_alerts(load(spark, data_dir, "logins")).select(
        "log_id", "alert_type", "severity", "description"
    )
    store.write("alerts", "new", ingest.numbered_alerts(store.read("alerts"), offered, as_of))
    return store.read("alerts")


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create accounts for the sign-ups whose name is free: append them to
    users, write the refused requests with their reason, and return the
    accepted requests with their new ids."""
    store = _store(spark, data_dir, "register_users")
    users, signups = store.read("users"), load(spark, data_dir, "user_signups")
    store.write("signups_accepted", "signups", ingest.register_users(users, signups))
    accepted = store.read_batch("signups_accepted", "signups")
    store.write("users", "signups", accepted)
    store.write("signups_refused", "signups", ingest.refused_signups(users, signups))
    return accepted


def merge_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the addresses listed from the history into the blacklist;
    write and return the whole blacklist."""
    store = _store(spark, data_dir, "merge_blacklist")
    stored = store.read("ip_blacklist")
    candidates = detect.auto_blacklist_from_logins(load(spark, data_dir, "logins"))
    store.write("ip_blacklist", "merge", blacklist.blacklist_additions(stored, candidates))
    return store.read("ip_blacklist")


def match_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins flagged when their address is blacklisted."""
    return blacklist.match_blacklist(load(spark, data_dir, "logins"), load(spark, data_dir, "ip_blacklist"))


def listed_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins from blacklisted addresses."""
    return blacklist.listed_ip_logins(load(spark, data_dir, "logins"), load(spark, data_dir, "ip_blacklist"))


def alert_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the address of their login."""
    return blacklist.alert_source_ips(load(spark, data_dir, "alerts"), load(spark, data_dir, "logins"))


def detect_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole cascade on the feed as one batch; return its alerts."""
    store = _store(spark, data_dir, "cascade")
    return cascade.run_batch(store, "feed", load(spark, data_dir, "login_feed"))


def replay_detection_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade one ingest day at a time; return all its alerts."""
    store = _store(spark, data_dir, "replay")
    return cascade.replay_detection_batches(store, load(spark, data_dir, "login_feed"))


# --- streaming ------------------------------------------------------------


def _run(*queries_: StreamingQuery) -> None:
    for q in queries_:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream (to completion); return the appended rows."""
    store = _store(spark, data_dir, "stream_ingest")
    _run(streams.start_ingest(spark, stream_path(data_dir, "login_feed"), store,
                              fresh_dir(spark, "ckpt-ingest"), available_now=True))
    return store.read_written("logins")


def _stream_alerts(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """A store to which the feed and its alerts have been streamed."""
    store = _store(spark, data_dir, name)
    _run(streams.start_ingest(spark, stream_path(data_dir, "login_feed"), store, fresh_dir(spark, "ckpt-ingest"), available_now=True))
    _run(streams.start_alerts(spark, store, fresh_dir(spark, "ckpt-alerts"), available_now=True))
    return store


def stream_bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts as the feed streams in; return every alert emitted."""
    store = _stream_alerts(spark, data_dir, "stream_alerts")
    return store.read_written("cascade_alerts").select(*cascade.CASCADE_COLUMNS)


def stream_auto_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts from the feed, then list addresses from the alert
    stream; return the listings."""
    store = _stream_alerts(spark, data_dir, "stream_blacklist")
    _run(streams.start_auto_blacklist(spark, store, fresh_dir(spark, "ckpt-listings"), available_now=True))
    return store.read_written("stream_listings")


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the console summary from the login and alert streams; return the
    final row."""
    store = _store(spark, data_dir, "stream_summary")
    _run(*streams.start_summary(
        spark, stream_path(data_dir, "logins"), stream_path(data_dir, "alerts"), store,
        (fresh_dir(spark, "ckpt-summary-logins"), fresh_dir(spark, "ckpt-summary-alerts")), available_now=True))
    return streams.summary_from_store(store)


def stream_blacklist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed feed rows from listed addresses; return the sink."""
    out = fresh_dir(spark, "stream_match")
    _run(streams.start_blacklist_match(
        spark, stream_path(data_dir, "login_feed"), load(spark, data_dir, "users"),
        load(spark, data_dir, "ip_blacklist"), out, fresh_dir(spark, "ckpt-match"), available_now=True))
    return spark.read.schema(streams.MATCH_SCHEMA).parquet(out)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-day figures from the login stream; return the final table."""
    store = _store(spark, data_dir, "stream_daily")
    _run(streams.start_daily_stats(spark, stream_path(data_dir, "logins"), store,
                                   fresh_dir(spark, "ckpt-daily"), available_now=True))
    return store.latest("daily_stats").orderBy(F.col("day").desc())


# --- key maintenance ------------------------------------------------------


def _maintenance_inputs(spark: SparkSession, data_dir: str):
    return (load(spark, data_dir, "key_requests"), load(spark, data_dir, "users"),
            load(spark, data_dir, "logins"), load(spark, data_dir, "alerts"))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the delete requests: write users, logins and alerts without
    the removed rows and the refused deletes; return the removed rows."""
    requests, users, logins, alerts = _maintenance_inputs(spark, data_dir)
    store = TableStore(spark, fresh_dir(spark, "deletes"))
    asked = settle(maintenance.user_deletes(requests, users, logins), "user-deletes")
    removed = settle(maintenance.cascade_delete(requests, users, logins, alerts, asked), "removed-rows")
    kept_users, kept_logins, kept_alerts = maintenance.apply_deletes(removed, users, logins, alerts)
    store.write("users", "deletes", kept_users)
    store.write("logins", "deletes", kept_logins)
    store.write("alerts", "deletes", kept_alerts)
    store.write("refused_deletes", "deletes", asked.filter(F.col("remaining_logins") > 0))
    return removed


def refused_user_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-user requests refused because the user still has logins."""
    requests, users, logins, _ = _maintenance_inputs(spark, data_dir)
    return maintenance.refused_user_deletes(requests, users, logins)


def cascade_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the re-key requests: write the re-keyed tables and the
    skipped requests; return every login's keys before and after."""
    requests, users, logins, alerts = _maintenance_inputs(spark, data_dir)
    folded = maintenance.fold_rekeys(requests, users, logins, alerts)
    store = _write_requested(spark, "rekeys", folded, users, logins, alerts)
    store.write("skipped_rekeys", "rekeys", maintenance.rekey_collisions(requests, folded))
    return maintenance.cascade_rekey(logins, folded)


def rekey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key requests that change nothing, with the reason."""
    requests, *tables = _maintenance_inputs(spark, data_dir)
    return maintenance.rekey_collisions(requests, maintenance.fold_rekeys(requests, *tables))


def skipped_rekeys_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table that every re-key request moved; none for skipped ones."""
    requests, *tables = _maintenance_inputs(spark, data_dir)
    return maintenance.rekeyed_rows(requests, maintenance.fold_rekeys(requests, *tables))


def apply_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out deletions and re-keys in the order they were made: write
    users, logins and alerts as they then stand; return what became of each
    request."""
    requests, *tables = _maintenance_inputs(spark, data_dir)
    folded = maintenance.fold_requests(requests, *tables)
    store = _write_requested(spark, "requests", folded, *tables)
    store.write("request_outcomes", "requests", maintenance.request_outcomes(requests, folded))
    return store.read("request_outcomes")


def _write_requested(
    spark: SparkSession, name: str, folded: DataFrame, users: DataFrame, logins: DataFrame, alerts: DataFrame
) -> TableStore:
    """A store that holds users, logins and alerts as the folded requests leave them."""
    store = TableStore(spark, fresh_dir(spark, name))
    for table, left in zip(("users", "logins", "alerts"), maintenance.apply_requests(folded, users, logins, alerts)):
        store.write(table, name, left)
    return store


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored tables into a store that holds only rows that keep the
    schema's rules; write the refused ones, whole, to ``refused_<table>``
    and return their ids and reasons."""
    judged = migrate.judge_tables(*(load(spark, data_dir, t) for t in ("users", "logins", "alerts", "ip_blacklist")))
    store = TableStore(spark, fresh_dir(spark, "migrated"))
    for table, rows in judged.items():
        store.write(table, "migrated", rows.filter(F.size("reasons") == 0))
        store.write(f"refused_{table}", "migrated", rows.filter(F.size("reasons") > 0))
    return migrate.refused_rows(judged)


# --- typed scans ----------------------------------------------------------


def load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the sign-in history; fails on a file of another shape."""
    return load(spark, data_dir, "logins", check=True)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the accounts."""
    return load(spark, data_dir, "users", check=True)


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the stored alerts."""
    return load(spark, data_dir, "alerts", check=True)


def load_ip_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the blacklist."""
    return load(spark, data_dir, "ip_blacklist", check=True)


def load_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the raw feed."""
    return load(spark, data_dir, "login_feed", check=True)


def refused_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up requests that registration refuses, with the reason:
    ``username_missing``, ``password_missing``, ``username_length``,
    ``password_length``, ``name_taken`` or ``name_repeated``."""
    return ingest.refused_signups(load(spark, data_dir, "users"), load(spark, data_dir, "user_signups"))
