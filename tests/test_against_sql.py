"""Each job with a SQL statement of its result gives the same rows as DuckDB
over the same tables."""

from __future__ import annotations

import pytest

from authwatch.expected_sql import available, expected_sql
from authwatch.plans import jobs
from tests.helpers import assert_same

# Jobs whose result may legitimately be empty on some inputs.
MAY_BE_EMPTY = {"scan_failed_logins", "recent_failures", "duplicate_blacklist_ips", "tampered_logins"}


@pytest.mark.parametrize("name", available())
def test_matches_sql(spark, sf001, name):
    n = assert_same(getattr(jobs, name)(spark, sf001), expected_sql(name), sf001)
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("name", available())
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), expected_sql(name), odd)


@pytest.mark.parametrize("name", ["security_overview", "daily_stats", "recent_alerts", "top_risky_users", "top_bad_ips",
                                  "sample_users"])
def test_ordered_results_match_in_order(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), expected_sql(name), sf001, ordered=True)
