"""The tables that jobs leave behind, read back from their folders."""

from __future__ import annotations

import os

from authwatch.plans import jobs
from authwatch.plans.store import TableStore
from authwatch.schemas import USERS
from authwatch.sources.tables import load
from authwatch.workspace import fresh_dir, shared_dir


def run_and_open(spark, job, data_dir, name):
    """The result rows of ``job`` and the store, called ``name``, that it wrote."""
    home = os.path.join(shared_dir(spark), "authwatch")
    before = set(os.listdir(home)) if os.path.isdir(home) else set()
    rows = job(spark, data_dir).collect()
    (made,) = [d for d in os.listdir(home) if d not in before and d.startswith(f"{name}-")]
    return rows, TableStore(spark, os.path.join(home, made))


def test_deletes_leave_the_other_rows(spark, sf001):
    removed, store = run_and_open(spark, jobs.cascade_delete, sf001, "deletes")
    assert removed
    for table, key in (("users", "user_id"), ("logins", "log_id"), ("alerts", "alert_id")):
        gone = {r.row_id for r in removed if r.table_name == table}
        expected = sorted(r[key] for r in load(spark, sf001, table).collect() if r[key] not in gone)
        assert sorted(r[key] for r in store.read(table).collect()) == expected


def test_rekeys_reach_every_table(spark, sf001):
    moved, store = run_and_open(spark, jobs.cascade_rekey, sf001, "rekeys")
    log_ids = {r.old_log_id: r.log_id for r in moved}
    owners = {r.log_id: r.user_id for r in moved}
    assert any(old != new for old, new in log_ids.items())
    assert {r.log_id: r.user_id for r in store.read("logins").collect()} == owners
    pointed = {a.alert_id: a.log_id for a in store.read("alerts").collect()}
    known = [a for a in load(spark, sf001, "alerts").collect() if a.log_id in log_ids]
    assert known and all(pointed[a.alert_id] == log_ids[a.log_id] for a in known)

    ids = {u.user_id: u.user_id for u in load(spark, sf001, "users").collect()}  # id now: id before
    for r in load(spark, sf001, "key_requests").filter("action = 'rekey_user'").orderBy("request_id").collect():
        if r.user_id in ids and r.new_user_id is not None and r.new_user_id not in ids:
            ids[r.new_user_id] = ids.pop(r.user_id)
    names = {u.user_id: u.username for u in load(spark, sf001, "users").collect()}
    assert {u.user_id: u.username for u in store.read("users").collect()} == {new: names[old] for new, old in ids.items()}


def test_scans_append_their_alerts(spark, sf001):
    found, store = run_and_open(spark, jobs.scheduled_scans, sf001, "scheduled_scans")
    top = load(spark, sf001, "alerts").agg({"alert_id": "max"}).first()[0]
    added = store.read("alerts").collect()
    assert found and sorted(a.alert_id for a in added) == list(range(top + 1, top + 1 + len(found)))
    assert sorted((a.log_id, a.created_at) for a in added) == sorted((r.log_id, r.created_at) for r in found)


def test_accepted_signups_become_users(spark, sf001):
    accepted, store = run_and_open(spark, jobs.register_users, sf001, "register_users")
    assert accepted and {(u.user_id, u.username) for u in store.read("users").collect()} == {
        (r.user_id, r.username) for r in accepted
    }


def test_readers_see_full_batches_only(spark):
    store = TableStore(spark, fresh_dir(spark, "half"))
    for number in (1, 2):
        store.write("users", f"b{number}", spark.createDataFrame([(number, "made-up", "h")], USERS))
    os.remove(os.path.join(store.batch_path("users", "b2"), "_SUCCESS"))  # as if the write had stopped half way
    assert [u.user_id for u in store.read("users").collect()] == [1]


def test_published_tables_are_always_whole(spark):
    store = TableStore(spark, fresh_dir(spark, "published"))
    for size in (1, 2, 3, 4):
        store.publish("figures", spark.range(size))
        assert store.latest("figures").count() == size
    assert len(os.listdir(store.table_path("figures"))) == 2
