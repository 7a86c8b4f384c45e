"""The detection rules as per-key state, for streams.

Whether a rule fires depends on a few latest times only: five failures lie in a
user's window if the fifth latest does, and three alerts in an address's if the
third latest does.  Those times are all the state a key has.  The first trigger
fills it from the stored tables, which no later one reads.

Ids grow with every stored batch, so rows with an id that a key has passed were
delivered before and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from authwatch.functions import lower_ip
from authwatch.operators.detect import alert_addresses

ALERTING_SCHEMA = "user_id long, log_id long, ip_address string, event_time timestamp_ntz, ingest_time timestamp_ntz"
LISTING_SCHEMA = "ip_address string, date_added timestamp_ntz"


def _latest(rows: DataFrame, key: str, time: str, count: int) -> DataFrame:
    """The ``count`` latest rows of each key."""
    order = Window.partitionBy(key).orderBy(F.col(time).desc())
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= count).drop("_rank")


def failure_history(logins: DataFrame, threshold: int) -> DataFrame:
    """What ``alerting_failures`` has to know of the stored logins: ``user_id, event_time``."""
    failures = logins.filter(F.col("status") == "failure").dropDuplicates(["log_id"])
    return _latest(failures.select("user_id", "event_time"), "user_id", "event_time", threshold)


def alert_history(alerts: DataFrame, logins: DataFrame, blacklist: DataFrame, threshold: int) -> DataFrame:
    """What ``listed_addresses`` has to know of the stored tables: ``ip_key, created_at``; a
    NULL time marks a listed address."""
    known = _latest(alert_addresses(alerts, logins).select("ip_key", "created_at"), "ip_key", "created_at", threshold)
    listed = blacklist.select(lower_ip().alias("ip_key")).filter(F.col("ip_key").isNotNull()).dropDuplicates()
    return known.unionByName(listed.withColumn("created_at", F.lit(None).cast("timestamp_ntz")))


# The processors are built in functions, so they are shipped to the Python
# workers by value and need no import of this package there.


def _failure_counter(threshold: int, window: timedelta) -> StatefulProcessor:
    reach = int(window.total_seconds() * 1_000_000)

    class FailureCounter(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getValueState("latest", "times array<long>, passed long")

        def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
            known, passed = self.state.get() or ([], 0)
            times = initialState["event_time"].dropna().astype("datetime64[us]").astype("int64").tolist()
            self.state.update((sorted([*known, *times])[-threshold:], passed))

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            latest, passed = self.state.get() or ([], 0)
            latest = list(latest)
            new = pd.concat(list(rows)).drop_duplicates("log_id").sort_values(["ingest_time", "log_id"])
            new = new[new["log_id"] > passed]
            events, arrivals = (new[c].astype("datetime64[us]").astype("int64").tolist() for c in ("event_time", "ingest_time"))
            fired = []
            for event, arrival in zip(events, arrivals):
                latest = sorted([*latest, event])[-threshold:]
                fired.append(len(latest) == threshold and latest[0] >= arrival - reach)
            if fired:
                self.state.update((latest, max(passed, int(new["log_id"].max()))))
            fields = ["user_id", "log_id", "ip_address", "event_time", "ingest_time"]
            yield new[fired][fields].astype({"ip_address": object})

    return FailureCounter()


def _alert_counter(threshold: int, window: timedelta) -> StatefulProcessor:
    reach = int(window.total_seconds() * 1_000_000)

    class AlertCounter(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getValueState("latest", "times array<long>, passed long, listed boolean")

        def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
            known, passed, listed = self.state.get() or ([], 0, False)
            times = initialState["created_at"].dropna().astype("datetime64[us]").astype("int64").tolist()
            listed = bool(listed or initialState["created_at"].isna().any())
            self.state.update((sorted([*known, *times])[-threshold:], passed, listed))

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            latest, passed, listed = self.state.get() or ([], 0, False)
            latest, found = list(latest), []
            new = pd.concat(list(rows)).drop_duplicates("alert_id").sort_values(["created_at", "alert_id"])
            new = new[new["alert_id"] > passed]
            for created, at in zip(new["created_at"].astype("datetime64[us]").astype("int64").tolist(), new["created_at"]):
                latest = sorted([*latest, created])[-threshold:]
                if not listed and sum(created - reach <= t <= created for t in latest) >= threshold:
                    listed = True
                    found.append((key[0], at))
            if len(new):
                self.state.update((latest, max(passed, int(new["alert_id"].max())), listed))
            yield pd.DataFrame(found, columns=["ip_address", "date_added"]).astype({"ip_address": object, "date_added": "datetime64[ns]"})

    return AlertCounter()


def alerting_failures(failures: DataFrame, history: DataFrame, threshold: int, window: timedelta) -> DataFrame:
    """Of a stream of failed logins, those that arrive while their user has ``threshold`` failures in ``window``."""
    return failures.groupBy("user_id").transformWithStateInPandas(
        _failure_counter(threshold, window), ALERTING_SCHEMA, "Append", "None", history.groupBy("user_id")
    )


def listed_addresses(alerts: DataFrame, history: DataFrame, threshold: int, window: timedelta) -> DataFrame:
    """From a stream of alerts, each address once, when it reaches ``threshold`` of them in ``window``.

    Alerts come in the order of their creation; addresses that are listed already give no row."""
    return alerts.groupBy("ip_key").transformWithStateInPandas(
        _alert_counter(threshold, window), LISTING_SCHEMA, "Append", "None", history.groupBy("ip_key")
    )
