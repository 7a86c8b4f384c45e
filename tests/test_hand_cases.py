"""Boundary cases of the brute-force and blacklist rules, built by hand.

Times are seconds after 2024-01-01 12:00:00; log ids count from 1.  Unless a
case says otherwise, rows are failures of user 1 from one address and arrive
at their event time.
"""

from __future__ import annotations

import datetime as dt

import pytest

from authwatch.operators import detect
from authwatch.operators.shared import recent_counts
from authwatch.schemas import LOGINS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
IP = "203.0.113.7"


def rows_of(spec):
    """spec items: (seconds, user, ip, status, ingest seconds or None)."""
    out = []
    for i, (s, user, ip, status, ingest) in enumerate(spec, start=1):
        ev = T0 + dt.timedelta(seconds=s)
        ing = T0 + dt.timedelta(seconds=ingest) if ingest is not None else ev
        out.append((i, user, ev, ip, status, 0, None, ing))
    return out


def fails(times, user=1, ip=IP):
    return [(t, user, ip, "failure", None) for t in times]


CASES = {
    "below threshold": (fails([0, 1, 2, 3]), [], None),
    "same-second burst": (fails([0] * 7), [5, 6, 7], 0),
    "on the edge": (fails([0, 150, 300, 450, 600]), [5], None),
    "past the edge": (fails([0, 150, 300, 450, 601]), [], None),
    "success between": (fails([0, 1, 2, 3]) + [(4, 1, IP, "success", None)] + fails([5]), [6], None),
    "many addresses": ([(t, 1, f"10.0.0.{t}", "failure", None) for t in range(7)], [5, 6, 7], None),
    "three victims": (fails([0] * 5, 1) + fails([900] * 5, 2) + fails([1800] * 5, 3), [5, 10, 15], 1800),
    "three victims, too slow": (fails([0] * 5, 1) + fails([900] * 5, 2) + fails([1801] * 5, 3), [5, 10, 15], None),
    "spraying": ([(0, u, IP, "failure", None) for u in range(1, 11)], [], None),
    "first listing wins": (fails([0] * 7) + fails([7200] * 7), [5, 6, 7, 12, 13, 14], 0),
    "future-dated": ([(36000, 1, IP, "failure", h * 3600) for h in range(5)], [5], None),
    "stale row": (fails([0] * 5) + [(-3600, 1, IP, "failure", 10)], [5, 6], None),
    "back-dated burst": ([(-3600, 1, IP, "failure", 0)] * 7, [], None),
}


@pytest.mark.parametrize("case", list(CASES))
def test_case(spark, case):
    spec, alert_ids, listed_at = CASES[case]
    df = spark.createDataFrame(rows_of(spec), LOGINS)
    got = sorted(r.log_id for r in detect.bruteforce_alerts(df).collect())
    assert got == alert_ids
    listed = detect.auto_blacklist_from_logins(df).collect()
    if listed_at is None:
        assert listed == []
    else:
        assert [(r.ip_address, r.date_added) for r in listed] == [(IP, T0 + dt.timedelta(seconds=listed_at))]


@pytest.mark.parametrize("minutes", [1, 7, 1440])
def test_slice_width_does_not_change_results(spark, minutes):
    spec = [row for rows, _, _ in CASES.values() for row in rows]
    df = spark.createDataFrame(rows_of(spec), LOGINS)
    base = sorted(tuple(r) for r in detect.bruteforce_alerts(df).collect())
    assert sorted(tuple(r) for r in detect.bruteforce_alerts(df, slice_minutes=minutes).collect()) == base


def test_one_clock_and_two_clock_counts_agree(spark):
    spec = [row for rows, _, _ in CASES.values() for row in rows]
    df = spark.createDataFrame(rows_of(spec), LOGINS).filter("status = 'failure'")
    both = detect.window_counts(df, "user_id", "event_time", "event_time", "log_id", detect.TEN_MINUTES)
    expected = sorted((r.log_id, r.hits) for r in both.collect())
    # A width below the window's is raised to it.
    for minutes in (1, 10, 13, 1440):
        got = recent_counts(df, "user_id", "event_time", "log_id", detect.TEN_MINUTES, minutes)
        assert sorted((r.log_id, r.hits) for r in got.collect()) == expected


def test_alert_sources_skip_logins_outside_the_look_back(spark, sf001):
    from authwatch.plans import cascade
    from authwatch.sources.tables import load

    alerts, logins = load(spark, sf001, "alerts"), load(spark, sf001, "logins")
    since = dt.datetime(2026, 2, 27)
    events = cascade.alert_events(alerts, logins, since)
    assert {tuple(r) for r in events.collect()} == {tuple(r) for r in cascade.alert_events(alerts, logins).collect() if r.created_at >= since}
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(log_id" in plan and "LessThanOrEqual(log_id" in plan
    assert cascade.alert_events(alerts, logins, dt.datetime(2030, 1, 1)).count() == 0
