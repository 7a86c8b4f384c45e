"""Comparing the members of groups in bounded cells, and joining links into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.workspace import settle

LINKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("links", T.LongType()),
        T.StructField("lowest", T.LongType()),
    ]
)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables that hold every row of the groups they hold, and where their groups start (one more entry at the end).

    The batches are sorted by ``key``, a number.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and rest[-1][key][-1].as_py() == batch[key][0].as_py() == batch[key][-1].as_py():
            rest.append(batch)
            continue
        rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
        values = rows[key].to_numpy()
        bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
        rest = rows.slice(bounds[-1]).to_batches()
    if rest:
        rows = pa.Table.from_batches(rest).combine_chunks()
        yield rows, [0, rows.num_rows]


def into_cells(members: DataFrame, group: str, id_col: str, sizes: DataFrame, cell_rows: int) -> DataFrame:
    """Deal the members of each group to cells in which every pair of them meets.

    ``sizes`` has each group's ``size``; groups that it lacks are dropped.  A
    group of up to ``cell_rows`` members is one cell.  A larger one is cut into
    parts of about that size, and each pair of parts is a cell, so no task
    holds more than two parts.  Adds ``cell``, ``part``, and ``crossed``, which
    says that only pairs from different parts are to be compared.
    """
    parts = F.ceil(F.col("size") / cell_rows)
    dealt = (
        members.join(sizes.where("size > 1"), group)
        .withColumn("part", F.pmod(F.xxhash64(id_col, F.lit(7)), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return dealt.withColumns({"cell": F.xxhash64(group, low, high), "crossed": F.col("part") != F.col("other")}).drop("other", "size")


def compare_cells(cells: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Run ``compare`` on each cell and sum up the links it finds.

    ``cells`` comes from ``into_cells`` and has the columns ``id``, ``weight``
    (how many equal rows it stands for) and what ``compare`` needs.  ``compare``
    takes the rows of a cell and gives a square matrix of true where two are
    linked.  The result has, for each row and cell, the ``links`` to other ids,
    counted with their weight, and the ``lowest`` id it reaches inside the cell.
    """

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, weight, part = (rows[c].to_numpy() for c in ("id", "weight", "part"))
        linked = compare(rows)
        np.fill_diagonal(linked, False)
        crossed = rows["crossed"].to_numpy()
        if crossed.any():
            # Rows of one part meet in that part's own cell.
            linked &= part[:, None] != part[None, :]
        lowest = ids.copy()
        some = np.flatnonzero(linked.any(axis=1))
        near, low = linked[np.ix_(some, some)], ids[some]
        while len(some):
            reached = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == low).all():
                break
            low = reached
        lowest[some] = low
        return ids[some], linked[some] @ weight, lowest[some]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "cell"):
            found = [links(rows.slice(a, b - a)) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
            columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], LINKS.names)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, LINKS)


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest one it knows.  Both are plain
    joins and aggregates over the edges, whose number never grows.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    pairs = settle(pairs, "links")
    before = state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        known = lowest(larger)
        smaller = known.select("u", F.col("m").alias("v")).unionByName(known.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = settle(smaller.distinct(), "links")
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
