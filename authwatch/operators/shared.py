"""Building blocks shared by the operators.

``logins_once`` and ``once_per_log`` remove logins that were loaded twice;
``recent_counts`` and ``running_totals`` compute per-key running figures that
stay parallel when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions import interval, minute_slice

# Width of the time slices that split one key's rows across tasks.
SLICE_MINUTES = 60


def logins_once(logins: DataFrame) -> DataFrame:
    """One row per ``log_id``: rows sharing a log_id are copies of one login."""
    return logins.dropDuplicates(["log_id"])


def once_per_log(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop repeated ``log_id`` rows inside a hash partitioning on ``by``.

    Copies of a login agree on every column, so they fall into the same
    partition; a later aggregate or window keyed by ``by`` then reuses this
    exchange instead of shuffling once for the dedupe and once more for
    itself.
    """
    return df.repartition(*by).dropDuplicates([*by, "log_id"])


def recent_counts(
    rows: DataFrame, key: str, time: str, seq: str, window: timedelta, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Add ``hits``: how many rows of the same key precede a row in
    ``(time, seq)`` order, itself included, by at most ``window``.

    Each row adds 1 at its time and takes it back after ``window``.  A row
    still counted when the next time slice begins is carried into that slice,
    so every slice of a key is summed alone, after a single exchange.  Slices
    are at least as wide as the window, so no row is carried twice.  Rows
    sharing ``seq`` are copies and count once; they are dropped inside the same
    exchange.

    The slice stays in the result as ``_slice``: rows of one key and time share
    it, so a further window by (key, _slice) needs no exchange.
    """
    width = max(slice_minutes, ceil(window / timedelta(minutes=1)))
    until = F.col(time) + interval(window)
    own, last = minute_slice(time, width), minute_slice(until, width)

    def mark(in_slice: Column, at: Column, kind: int, delta: int) -> Column:
        return F.struct(in_slice.alias("_slice"), at.alias("_t"), F.lit(kind).alias("_kind"), F.lit(delta).alias("_delta"))

    carried = F.when(last > own, mark(last, F.col(time), -1, 1))
    marks = F.array(mark(own, F.col(time), 0, 1), carried, mark(last, until, 1, -1))
    running = Window.partitionBy(key, "_slice").orderBy("_t", "_kind", seq).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.select("*", F.inline(F.filter(marks, lambda m: m.isNotNull())))
        .repartition(key, "_slice")
        .dropDuplicates([key, "_slice", "_kind", seq])
        .withColumn("hits", F.sum("_delta").over(running))
        .filter(F.col("_kind") == 0)
        .select(*rows.columns, "_slice", "hits")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_col: str,
    totals: Mapping[str, Column],
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Inclusive running sums per key, in ``order``, split by ``slice_col``.

    A plain window partitioned by the key sends each key to one task, so a hot
    user or address would hold a large share of all rows in one task.  Here
    each key is cut into slices (``slice_col`` must not decrease along
    ``order`` within a key).  Each slice gets its local running sum from a
    window partitioned by (key, slice), its own total from an aggregate on the
    same partitioning, and an offset, the sum of the key's earlier slices,
    from a window over the small per-slice table.  The offsets are joined back
    on (key, slice).  The result equals the one-window running sum exactly.

    With ``distinct_on``, rows equal on (key, slice, *distinct_on) count
    once; the dedupe runs inside the same exchange, so copies of a row cost no
    extra shuffle.  Rows with NULL keys are kept (they form their own key).

    Adds one column per entry of ``totals``.
    """
    keys = list(keys)
    names = list(totals)
    # One struct holds the key and slice: it is never NULL, so the join below
    # is a plain equality and keeps the partitioning of the running sums.
    base = df.select("*", F.struct(*keys, slice_col).alias("_part"), *[totals[n].alias(f"_v_{n}") for n in names])
    vals = base.repartition("_part")
    if distinct_on:
        vals = vals.dropDuplicates(["_part", *distinct_on])
        base = base.dropDuplicates(["_part", *distinct_on])

    w_local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = vals.select(
        *df.columns,
        "_part",
        *[F.sum(f"_v_{n}").over(w_local).alias(f"_l_{n}") for n in names],
    )
    # Slice totals aggregate the unshuffled rows, so map-side partial
    # aggregation shrinks this branch to one row per (key, slice) per task.
    per_slice = base.groupBy("_part").agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in names])
    w_prev = (
        Window.partitionBy(*[F.col(f"_part.{k}") for k in keys] or [F.lit(0)])
        .orderBy(F.col(f"_part.{slice_col}"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_slice.select(
        "_part", *[F.coalesce(F.sum(f"_s_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}") for n in names]
    )
    return local.join(offsets, "_part").select(
        *df.columns,
        *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).cast("long").alias(n) for n in names],
    )
