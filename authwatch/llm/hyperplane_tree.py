"""Searching vectors by inner product with a tree of split points.

Every node of the tree has a few split points; a row goes to the nearest one,
so hyperplanes bound the subtrees.  For each split point the node knows the
range of its distances to the rows of every sibling subtree.  A search for
scores inside a window looks for rows in an annulus around the query; it skips
each subtree whose ranges show that it has none there.  Leaves are compared in
full, so results are exact.

Inner products become distances by one more component that gives all rows the
same length: the closer such a row is to a query, the higher its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.workspace import settle

#: Rows that the tree is fitted on.  Every row is then indexed.
FIT_ROWS = 16384
#: Split points of a node, and the fewest sampled rows that are split.
BRANCHES = 8
LEAST_SPLIT = 64
#: Rows that a leaf should hold; also the most rows, and queries, that are compared at once.
CELL_ROWS = 8192
#: Queries whose scores are held in memory at once.
QUERY_BLOCK = 512


@dataclass
class Node:
    """Split points and, per split point and child, the least and largest distance.  A leaf is just its number."""

    points: np.ndarray
    children: list[Node | int]
    low: np.ndarray = field(default=None)
    high: np.ndarray = field(default=None)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)[None, :] - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def fit_tree(rows: np.ndarray, total: int) -> Node | int:
    """A tree for ``total`` vectors, of which ``rows`` is a sample.  Leaves are numbered from 0.

    Split points are chosen far from each other: each is the row whose nearest
    one so far is the furthest away.
    """
    leaves = iter(range(len(rows) + 1))
    largest = max(LEAST_SPLIT, CELL_ROWS * len(rows) / max(total, 1))

    def grow(members: np.ndarray) -> Node | int:
        if len(members) <= largest:
            return next(leaves)
        points = members[:1]
        nearest = _distances(members, points)[:, 0]
        while len(points) < BRANCHES and nearest.max() > 0:
            points = np.vstack([points, members[nearest.argmax()]])
            nearest = np.minimum(nearest, _distances(members, points[-1:])[:, 0])
        own = _distances(members, points).argmin(axis=1)
        if (own == own[0]).all():
            return next(leaves)
        return Node(points, [grow(members[own == i]) for i in range(len(points))])

    return grow(rows)


def nodes_of(tree: Node | int) -> list[Node]:
    """The inner nodes of ``tree``, from the top."""
    return [] if isinstance(tree, int) else [tree, *(n for child in tree.children for n in nodes_of(child))]


def place_rows(tree: Node | int, rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The leaf of every row, and the distances that the rows add to the nodes' ranges.

    The latter as tuples: the node by its number in ``nodes_of``, the child,
    the split point, the least and the largest distance.
    """
    leaf, ranges = np.zeros(len(rows), np.int64), []
    number = {id(node): i for i, node in enumerate(nodes_of(tree))}

    def descend(node: Node | int, index: np.ndarray) -> None:
        if isinstance(node, int):
            leaf[index] = node
            return
        away = _distances(rows[index], node.points)
        own = away.argmin(axis=1)
        for child in np.unique(own).tolist():
            inside = away[own == child]
            both = zip(inside.min(axis=0).tolist(), inside.max(axis=0).tolist())
            ranges.extend((number[id(node)], child, point, low, high) for point, (low, high) in enumerate(both))
            descend(node.children[child], index[own == child])

    descend(tree, np.arange(len(rows)))
    return leaf, ranges


def leaves_in_reach(tree: Node | int, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves, each with the queries that may have rows of it between the distances ``inner`` and ``outer``."""
    # Distances are rounded; a subtree is skipped only where its ranges are clear.
    slack = 1e-6 * (1 + np.sqrt((queries**2).sum(axis=1)))

    def descend(node: Node | int, index: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if isinstance(node, int):
            yield node, index
            return
        away = _distances(queries[index], node.points)
        for child, below in enumerate(node.children):
            low, high = node.low[:, child], node.high[:, child]
            if np.isinf(low).any():  # no row went there
                continue
            nearest = np.maximum(away - high, low - away).max(axis=1) - slack[index]
            furthest = (away + high).min(axis=1) + slack[index]
            reached = (nearest <= outer[index]) & (furthest >= inner[index])
            if reached.any():
                yield from descend(below, index[reached])

    yield from descend(tree, np.arange(len(queries)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """``vectors`` as rows of ``width`` numbers; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with one more component, which brings their squared length to ``longest``."""
    return np.hstack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))[:, None]])


QUERY = ["asker", "query"]
INDEXED = "id long, label long, vector array<double>, leaf long"
ASKED = "asker long, query int, label long, vector array<double>, low double, high double"


@dataclass
class Index:
    """``rows`` in the leaves of ``tree``; ``leaves`` has the number of parts in which each leaf is compared.

    ``longest`` is the largest squared length of a row, ``width`` the most components.
    """

    rows: DataFrame
    leaves: DataFrame
    tree: Node | int
    longest: float
    width: int


def build_index(rows: DataFrame) -> Index:
    """Index every row of ``rows``, which has id and label, both long, and vector, an array of doubles."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, width, total = rows.agg(F.coalesce(F.max(square), F.lit(0.0)), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    sample = rows.orderBy(F.xxhash64("id")).select("vector").limit(FIT_ROWS).toPandas()
    tree = fit_tree(_lengthened(_matrix(sample["vector"], width), longest), total)

    def leaf_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=place_rows(tree, _lengthened(_matrix(batch["vector"], width), longest))[0])

    def ranges_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, ranges = place_rows(tree, _lengthened(_matrix(batch["vector"], width), longest))
            yield pd.DataFrame(ranges, columns=["node", "child", "point", "low", "high"])

    placed = settle(rows.select("id", "label", "vector").mapInPandas(leaf_of, INDEXED), "tree-rows")
    nodes = nodes_of(tree)
    for node in nodes:
        shape = (len(node.points), len(node.children))
        node.low, node.high = np.full(shape, np.inf), np.full(shape, -np.inf)
    ranges = placed.mapInPandas(ranges_of, "node int, child int, point int, low double, high double")
    for r in ranges.groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        nodes[r.node].low[r.point, r.child], nodes[r.node].high[r.point, r.child] = r.low, r.high
    leaves = settle(placed.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts")), "tree-leaves")
    return Index(placed, leaves, tree, longest, width)


def search(index: Index, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows of every query, as asker, query, id, score and rank (from 1).

    ``queries`` has the columns of ``ASKED``: the id of the row that asks, which
    never finds itself, the number of its query, its label and vector, and the
    scores from ``low`` to ``high`` that are wanted.  Rows found have the query's label
    with ``same_label`` and another one without.  Higher scores come first,
    then smaller ids.  Components are whole numbers and scores below 2**39.

    The leaf that a query itself belongs to is searched first.  The worst of a
    full result from there narrows the window for the other leaves.
    """
    tree, longest, width = index.tree, index.longest, index.width

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=place_rows(tree, _lengthened(_matrix(batch["vector"], width), longest))[0])

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            squares = (rows**2).sum(axis=1) + longest
            inner, outer = (np.sqrt(np.maximum(squares - 2 * batch[c].to_numpy(), 0)) for c in ("high", "low"))
            for leaf, which in leaves_in_reach(tree, np.hstack([rows, np.zeros((len(rows), 1))]), inner, outer):
                yield batch.iloc[which].assign(leaf=leaf)

    asked = queries.select("asker", F.col("query").cast("int"), "label", "vector", F.col("low").cast("double"), F.col("high").cast("double"))
    first = _best(_compare(index, asked.mapInPandas(home, f"{ASKED}, leaf long"), count, same_label), count)
    worst = first.where(F.col("rank") == count).select(*QUERY, F.col("score").alias("worst"))
    narrowed = settle(asked.join(worst, QUERY, "left").withColumn("low", F.greatest("low", "worst")).drop("worst"), "tree-queries")
    return _best(_compare(index, narrowed.mapInPandas(reach, f"{ASKED}, leaf long"), count, same_label), count)


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy(*QUERY).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _compare(index: Index, sent: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each query and leaf it is sent to, its best rows in each part of that leaf.

    Parts of a leaf meet blocks of queries in cells of bounded size, however
    many rows the leaf holds and however many queries reach it.
    """
    sent = settle(sent, "tree-sent")
    width = index.width
    sizes = index.leaves.join(sent.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_ROWS).alias("blocks")), "leaf")

    def deal(rows: DataFrame, key: list[str], own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        dealt = rows.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64(*key), F.col(f"{own}s"))).withColumn(other, every)
        return dealt.drop("parts", "blocks").groupBy("leaf", "part", "block")

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = rows.sort_values("id", ignore_index=True)
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        for at in range(0, len(asked) if len(rows) else 0, QUERY_BLOCK):
            some = asked.iloc[at : at + QUERY_BLOCK]
            own, label, low, high = (some[c].to_numpy()[:, None] for c in ("asker", "label", "low", "high"))
            scores = _matrix(some["vector"], width) @ vectors.T
            wanted = (scores >= low) & (scores <= high) & ((labels == label) == same_label) & (ids != own)
            # Of equal scores the smaller id is to win, so its place takes part in the order.
            order = np.where(wanted, np.arange(len(ids)) - scores * len(ids), np.inf)
            best = np.argpartition(order, min(count, len(ids)) - 1, axis=1)[:, :count]
            query, place = np.nonzero(np.isfinite(np.take_along_axis(order, best, axis=1)))
            row = best[query, place]
            found.append(some[QUERY].iloc[query].assign(id=ids[row], score=scores[query, row].astype(np.int64)))
        return pd.concat(found) if found else pd.DataFrame(columns=[*QUERY, "id", "score"])

    pairs = deal(sent, QUERY, "block", "part").cogroup(deal(index.rows, ["id"], "part", "block"))
    return pairs.applyInPandas(compare, "asker long, query int, id long, score long")
