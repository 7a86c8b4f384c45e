"""Moving the stored tables under the rules of their schema.

A row is refused for each kind of rule it breaks: ``column`` (see the column
rules in ``operators.integrity``), ``unique`` (its name or address equals that
of an accepted row with a smaller id) and ``reference`` (it points at no
accepted row).  Tables are checked in the order of their references, so what a
refused row leaves without a parent is refused too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import lower_ip
from authwatch.operators.integrity import alert_violations, entry_violations, login_violations, name_key, user_violations
from authwatch.workspace import settle

#: Key column of each table, in the order of their references.
KEYS = {"users": "user_id", "logins": "log_id", "alerts": "alert_id", "ip_blacklist": "ip_id"}


def _judge(rows: DataFrame, table: str, columns: list[str], broken: dict[str, Column]) -> DataFrame:
    """``columns`` of ``rows`` with the ascending ``reasons`` to refuse them, written once."""
    reasons = F.array_compact(F.array(*(F.when(b, F.lit(name)) for name, b in sorted(broken.items()))))
    return settle(rows.select(*columns, reasons.alias("reasons")), f"judged-{table}")


def _hold_once(rows: DataFrame, table: str, faulty: Column, value: Column) -> DataFrame:
    """``rows`` judged by their column rules and by ``value``, which accepted rows may hold once.

    Of the rows that hold a value, the first without another fault is accepted;
    it refuses all that come after it, and none before."""
    key = KEYS[table]
    keyed = rows.withColumns({"_value": value, "_faulty": faulty})
    first = keyed.filter(~F.col("_faulty")).groupBy("_value").agg(F.min(key).alias("_first"))
    joined = keyed.join(first, "_value", "left")
    return _judge(joined, table, rows.columns, {"column": F.col("_faulty"), "unique": F.col(key) > F.col("_first")})


def _refer_to(rows: DataFrame, table: str, faulty: Column, parents: DataFrame, key: str, required: bool) -> DataFrame:
    """``rows`` judged by their column rules and by whether ``key`` is that of an accepted row of ``parents``."""
    known = parents.filter(F.size("reasons") == 0).select(F.col(key).alias("_parent"))
    joined = rows.join(known, F.col(key) == F.col("_parent"), "left")
    lost = F.col("_parent").isNull() & (F.lit(required) | F.col(key).isNotNull())
    return _judge(joined, table, rows.columns, {"column": faulty, "reference": lost})


def judge_tables(users: DataFrame, logins: DataFrame, alerts: DataFrame, blacklist: DataFrame) -> dict[str, DataFrame]:
    """Every row of the four tables with its ``reasons`` to be refused; none for accepted rows.

    Copies of a login are one row.  Migrating the accepted rows again refuses
    nothing."""
    once = logins.dropDuplicates(["log_id"])
    broken = {t: F.size(v()) > 0 for t, v in zip(KEYS, (user_violations, login_violations, alert_violations, entry_violations))}
    judged = {"users": _hold_once(users, "users", broken["users"], name_key())}
    judged["logins"] = _refer_to(once, "logins", broken["logins"], judged["users"], "user_id", required=True)
    judged["alerts"] = _refer_to(alerts, "alerts", broken["alerts"], judged["logins"], "log_id", required=False)
    judged["ip_blacklist"] = _hold_once(blacklist, "ip_blacklist", broken["ip_blacklist"], lower_ip())
    return judged


def refused_rows(judged: dict[str, DataFrame]) -> DataFrame:
    """The refused rows of all tables: ``table_name, row_id, reasons``."""
    parts = [
        rows.filter(F.size("reasons") > 0).select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_id"), "reasons")
        for table, rows in judged.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
