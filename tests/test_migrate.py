"""Migrated tables against a row-by-row model."""

from __future__ import annotations

import datetime as dt
import unicodedata

from authwatch.operators import migrate
from authwatch.operators.integrity import validate_rows
from authwatch.plans import jobs
from authwatch.schemas import ALERTS, IP_BLACKLIST, LOGINS, USERS
from authwatch.sources.tables import load
from tests.test_written_tables import run_and_open

TABLES = ("users", "logins", "alerts", "ip_blacklist")


def plain_name(name):
    """Case and accents dropped; enough for the made-up names below."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower()


def model(rows, broken, name=plain_name):
    """Insert row after row, as a store would that refuses bad ones."""
    refused, accepted = {}, {t: set() for t in TABLES}
    for table, key, value in (("users", "user_id", "username"), ("logins", "log_id", None), ("alerts", "alert_id", None), ("ip_blacklist", "ip_id", "ip_address")):
        held = set()
        for r in sorted({r[key]: r for r in rows[table]}.values(), key=lambda r: r[key]):
            reasons = ["column"] if r[key] in broken[table] else []
            if table == "logins" and r.user_id not in accepted["users"]:
                reasons.append("reference")
            if table == "alerts" and r.log_id is not None and r.log_id not in accepted["logins"]:
                reasons.append("reference")
            same = value and r[value] is not None and (name(r[value]) if table == "users" else r[value].lower())
            if value and same in held:
                reasons.append("unique")
            if reasons:
                refused[table, r[key]] = reasons
            else:
                accepted[table].add(r[key])
                held.add(same)
    return refused


def check(tables):
    rows = {t: df.collect() for t, df in tables.items()}
    broken = {t: {r[0] for r in validate_rows(df, t).collect() if r.violations} for t, df in tables.items()}
    judged = migrate.judge_tables(*tables.values())
    refused = migrate.refused_rows(judged).collect()
    assert {(r.table_name, r.row_id): r.reasons for r in refused} == model(rows, broken)
    assert len({(r.table_name, r.row_id) for r in refused}) == len(refused)
    accepted = {t: df.filter("size(reasons) = 0").drop("reasons") for t, df in judged.items()}
    assert migrate.refused_rows(migrate.judge_tables(*accepted.values())).count() == 0


def test_refusals_reach_rows_that_refer_to_them(spark):
    t = dt.datetime(2026, 3, 1)
    users = [(1, "x" * 51, "h"), (2, "Zoé", "h"), (3, "zoé", None), (4, "ZOE", "h"), (5, "zoe ", "h"), (6, None, "h")]
    logins = [(i, u, t, "ip", "failure", 0, None, None) for i, u in ((10, 1), (11, 2), (11, 2), (12, 4), (13, 99), (-1, 2))]
    alerts = [(i, log, "made up", None, None, None) for i, log in ((20, 10), (21, 11), (22, None), (23, 50), (24, -1))]
    listed = [(30, "AB::1", "r" * 300, None), (31, "ab::1", None, None), (32, "AB::1", None, None), (33, " ab::1", None, None), (34, None, None, None)]
    data = zip(TABLES, (users, logins, alerts, listed), (USERS, LOGINS, ALERTS, IP_BLACKLIST))
    check({name: spark.createDataFrame(rows, schema) for name, rows, schema in data})


def test_migration_writes_every_row_once(spark, sf001):
    refused, store = run_and_open(spark, jobs.migrate_tables, sf001, "migrated")
    assert {r.table_name for r in refused} >= {"users", "logins"}
    for table in TABLES:
        stored = load(spark, sf001, table).distinct().collect()
        quarantined = store.read(f"refused_{table}").collect()
        assert {r[0]: r.reasons for r in quarantined} == {r.row_id: r.reasons for r in refused if r.table_name == table}
        written = [*map(tuple, store.read(table).collect()), *(tuple(r)[:-1] for r in quarantined)]
        assert sorted(map(str, written)) == sorted(str(tuple(r)) for r in stored)
