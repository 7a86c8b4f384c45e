"""Generic entry points: views, blacklist modes, row rules and orphan checks."""

from __future__ import annotations

import pytest

from authwatch.operators import blacklist, integrity, reports
from authwatch.sources.tables import load


def test_views_are_queryable_with_sql(spark, sf0001):
    logins, alerts, users = (load(spark, sf0001, t) for t in ("logins", "alerts", "users"))
    names = reports.register_views(logins, alerts, users)
    assert names == ["vw_security_overview", "vw_fail_trend", "vw_fail_spike", "vw_daily_stats"]
    n = spark.sql("SELECT sum(total_logins) AS n FROM vw_daily_stats").first().n
    assert n == logins.dropDuplicates(["log_id"]).count()


def test_blacklist_modes_partition_the_logins(spark, sf001):
    logins, listed = load(spark, sf001, "logins"), load(spark, sf001, "ip_blacklist")
    kept = {r.log_id for r in blacklist.match_blacklist(logins, listed, how="keep").collect()}
    dropped = {r.log_id for r in blacklist.match_blacklist(logins, listed, how="drop").collect()}
    flags = {r.log_id: r.is_blacklisted for r in blacklist.match_blacklist(logins, listed).collect()}
    assert kept and dropped and not kept & dropped
    assert kept == {k for k, v in flags.items() if v} and dropped == {k for k, v in flags.items() if not v}
    with pytest.raises(ValueError):
        blacklist.match_blacklist(logins, listed, how="block")


def test_generic_rules_and_orphans(spark, sf001):
    users, logins, alerts = (load(spark, sf001, t) for t in ("users", "logins", "alerts"))
    assert sorted(map(tuple, integrity.validate_rows(users, "users").collect())) == sorted(
        map(tuple, integrity.validate_users(users).collect()))
    with pytest.raises(ValueError):
        integrity.validate_rows(users, "nope")
    generic = {r.alert_id for r in integrity.orphan_rows(alerts, logins, "log_id").collect()}
    assert generic == {r.alert_id for r in integrity.orphan_alerts(alerts, logins).collect()}
