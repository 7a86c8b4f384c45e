"""Dense, ordered ids computed in parallel.

A global ``row_number`` runs in one task.  Instead the rows are sorted over many
tasks by ranges of the order columns and written with their position in their
range; the row counts of the ranges before give each range its first id.  Equal
order values are told apart by a hash of the row, so a bulk load at one time is
spread over tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.workspace import settle


def assign_ids(df: DataFrame, id_col: str, order_cols: Sequence[str], start: int = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1 .. start + N`` in the
    order of ``order_cols`` (NULLs first); rows equal there get consecutive ids.

    The input is read twice, to find the ranges and to sort, so it is written
    first.  The sorted rows are written as well: a position never depends on
    working them out again after an executor is lost."""
    df = settle(df, "rows-to-number")
    order = [*[F.col(c).asc_nulls_first() for c in order_cols], F.xxhash64(*df.columns).asc()]
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id that Spark gives here holds the task in its upper bits and the row's place there in the lower 33.
    placed = ranges.withColumn("_place", F.monotonically_increasing_id())
    placed = settle(placed.withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)}), "sorted-rows")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    firsts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(firsts, "_range").select(*df.columns, (F.lit(start + 1) + F.col("_before") + F.col("_place")).cast("long").alias(id_col))


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table), as a driver-side int."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
