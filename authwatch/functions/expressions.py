"""Column expressions used across the operators.

All of them are zone-free: they never pass a TIMESTAMP_NTZ value through the
session time zone, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the feed normaliser: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval(window: timedelta | int | float) -> Column:
    """A day-time interval literal for a window given as timedelta or seconds."""
    seconds = window.total_seconds() if isinstance(window, timedelta) else float(window)
    whole = int(seconds)
    micros = int(round((seconds - whole) * 1_000_000))
    text = f"INTERVAL '{whole}.{micros:06d}' SECOND"
    return F.expr(text)


def ntz_literal(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no time zone applies."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def ts_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-less timestamp (fraction dropped)."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def whole_second(ts: Column | str) -> Column:
    """Round a zone-less timestamp to the whole second, half a second rounding up."""
    t = (F.col(ts) if isinstance(ts, str) else ts) + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def around_address(
    user_id: Column | str = "user_id", event_time: Column | str = "event_time", status: Column | str = "status"
) -> tuple[Column, Column]:
    """What ``log_digest`` hashes before and after the address."""
    before = F.concat(_col(user_id).cast("string"), F.lit("|"))
    return before, F.concat(F.lit("|"), ts_text(_col(event_time)), F.lit("|"), _col(status))


def log_digest(
    user_id: Column | str = "user_id",
    ip_address: Column | str = "ip_address",
    event_time: Column | str = "event_time",
    status: Column | str = "status",
) -> Column:
    """Lower-case hex SHA-256 of ``user_id|ip_address|event_time|status``.

    The time is written ``yyyy-MM-dd HH:mm:ss``.  Any NULL part gives NULL.
    """
    before, after = around_address(user_id, event_time, status)
    return F.sha2(F.concat(before, _col(ip_address), after), 256)


def clock(ingest_time: str = "ingest_time", event_time: str = "event_time") -> Column:
    """Arrival clock of a stored login: its ingest time, else its event time."""
    return F.coalesce(F.col(ingest_time), F.col(event_time))


def failure_flag(status: str = "status") -> Column:
    """1 for a failed login, else 0."""
    return F.when(F.col(status) == "failure", F.lit(1)).otherwise(F.lit(0))


def lower_ip(ip: str = "ip_address") -> Column:
    """Address key: lower case, surrounding white space kept."""
    return F.lower(F.col(ip))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``)."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)`` half up, computed exactly on integers.

    With ``q = (2 * 10**scale * num + den) div (2 * den)`` the result is
    ``q / 10**scale``; 23 of 160 at scale 4 (percent with two decimals)
    gives 0.1438, where floating point would give 0.1437.
    """
    factor = 10**scale
    q = (F.lit(2 * factor) * num.cast("long") + den.cast("long")).cast("decimal(38,0)")
    q = F.call_function("div", q, (F.lit(2) * den.cast("long")).cast("decimal(38,0)"))
    return (q.cast("double") / F.lit(float(factor)))


def minute_slice(ts: Column | str, minutes: int) -> Column:
    """Index of the ``minutes``-wide time slice holding a zone-less timestamp.

    Slices are numbered from 1970-01-01 00:00 and grow with time, so they can
    split one key's ordered rows into independent pieces.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    minute_of_day = F.hour(t).cast("long") * 60 + F.minute(t).cast("long")
    return F.floor((day * 1440 + minute_of_day) / F.lit(minutes)).cast("long")
