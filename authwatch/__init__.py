"""authwatch: login-security analytics as Spark DataFrame jobs.

Given sign-in history and a raw login feed, the package validates and hashes
login records, raises brute-force alerts, blacklists repeat-offender
addresses, runs scheduled failure scans, keeps the tables consistent under
deletes and re-keys, and produces the dashboard and console reports, in batch
and as Structured Streaming jobs.

Every operator is a plain function from DataFrames to a DataFrame, so they
compose with ``DataFrame.transform`` and leave planning to Catalyst.
"""

__all__ = ["schemas", "operators", "sources", "functions", "plans", "streaming"]
