"""Sprays and incidents against row-by-row models, on random made-up logins."""

from __future__ import annotations

import datetime as dt

import pytest

from authwatch.operators import attacks
from authwatch.schemas import LOGINS
from tests.test_rules_model import model_alerts, random_logins

TEN = dt.timedelta(minutes=10)


def model_sprays(rows, users):
    failures = {(r[3].lower(), r[1], r[2]) for r in rows if r[4] == "failure"}
    found = {}
    for ip, _, at in sorted(failures, key=lambda f: f[2]):
        count = len({u for i, u, t in failures if i == ip and at - TEN <= t <= at})
        if count >= users:
            first, most = found.get(ip, (at, 0))
            found[ip] = first, max(most, count)
    return {(ip, *values) for ip, values in found.items()}


def model_incidents(rows):
    once = {r[0]: r for r in rows}
    found = []
    for log_id, user, at, ip in sorted(model_alerts(rows), key=lambda a: (a[1], a[2])):
        if not found or found[-1]["user"] != user or at - found[-1]["times"][-1] > TEN:
            found.append({"user": user, "times": [], "ips": set()})
        found[-1]["times"].append(at)
        found[-1]["ips"].add(ip)
    out = set()
    for i in found:
        start, end = i["times"][0], i["times"][-1]
        entries = [r[7] or r[2] for r in once.values() if r[1] == i["user"] and r[4] == "success" and r[3].lower() in i["ips"]]
        out.add((i["user"], start, end, len(i["times"]), len(i["ips"]), min((c for c in entries if start <= c <= end + TEN), default=None)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("minutes", [10, 60])
def test_attacks_match_row_by_row_models(spark, seed, minutes):
    rows = random_logins(seed)
    df = spark.createDataFrame(rows, LOGINS).repartition(5)
    for users in (2, 4):
        sprays = attacks.spray_attacks(df, users=users, slice_minutes=minutes).collect()
        assert {tuple(r) for r in sprays} == model_sprays(rows, users) and len(sprays) == len({r.ip_address for r in sprays})
    expected = model_incidents(rows)
    got = attacks.attack_incidents(df, slice_minutes=minutes).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_incidents_hold_all_alerts(spark, sf001):
    from authwatch.plans import jobs

    assert jobs.attack_incidents(spark, sf001).agg({"alerts": "sum"}).first()[0] == jobs.bruteforce_alerts(spark, sf001).count()


def test_no_logins_no_attacks(spark):
    none = spark.createDataFrame([], LOGINS)
    assert attacks.spray_attacks(none).count() == attacks.attack_incidents(none).count() == 0
