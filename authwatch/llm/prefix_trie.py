"""A trie of conversation beginnings, with sums over its subtrees.

Conversations that begin alike share the nodes of their common turns.  A node
is named by its depth and the smallest conversation below it.

Sums over subtrees come from a centroid decomposition of the edges from nodes
to their parents: each component is split at the node that leaves no part with
more than half its weight, the totals below that node are added to the nodes on
the path from it to the component's top, and the parts are split in turn.  So a
trie as deep as its longest conversation takes a logarithmic number of steps.
Components that a task can hold are summed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.groups import whole_groups
from authwatch.llm.turns import place_turns, prefix_hashes
from authwatch.workspace import settle

#: Turns, counted once per conversation, of a component that one task sums.
COMPONENT_TURNS = 1 << 14
#: Conversation ids whose text is put together in one row before hashing.
IDS_PER_PIECE = 1 << 16

NODE = ["conv_id", "depth"]


def build_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and the way of every conversation through them.

    ``turns`` has conv_id, turn, role and text; a missing role or text is
    empty.  ``conversations`` lists every conv_id, those without turns too.

    Nodes have conv_id, depth, parent_conv_id, n_convs, n_children, chars (of
    the last turn's text) and size, the turns below and at the node, counted
    once per conversation.  Ways have conv_id and depth, the node there as
    owner, its parent as parent_owner, and whether the conversation ends there.
    """
    filled = turns.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")})
    placed = place_turns(filled).withColumn("chars", F.length("text").cast("long"))
    rows = settle(prefix_hashes(placed, keep=("chars",)).withColumnRenamed("place", "depth"), "trie-turns")
    lengths = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    rows = settle(rows.join(lengths, "conv_id"), "trie-turns")

    key = ["depth", "h1", "h2"]
    none = F.lit(0).cast("decimal(38,0)")
    ids = settle(conversations.select("conv_id").where("conv_id is not null").distinct(), "trie-conversations")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    members = rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
        F.min(F.col("h1") - F.col("own1")).cast("decimal(38,0)").alias("p1"),
        F.min(F.col("h2") - F.col("own2")).cast("decimal(38,0)").alias("p2"),
    )
    members = settle(members, "trie-members")
    below = members.where("depth = 1").agg(F.coalesce(F.sum("size"), F.lit(0))).scalar()
    top = root.select(
        F.lit(0).alias("depth"), none.alias("h1"), none.alias("h2"), "conv_id", "n_convs", F.lit(0).alias("chars"),
        (below + F.col("n_convs")).alias("size"), F.lit(None).alias("p1"), F.lit(None).alias("p2"),
    )
    named = settle(members.unionByName(top.select([F.col(f.name).cast(f.dataType) for f in members.schema])), "trie-named")

    above = named.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    linked = settle(named.join(above, ["depth", "p1", "p2"], "left"), "trie-linked")
    children = linked.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    nodes = linked.join(children.agg(F.count("*").alias("n_children")), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "chars", "size"
    )
    owners = linked.select(*key, F.col("conv_id").alias("owner"), F.col("parent_conv_id").alias("parent_owner"))
    ways = rows.join(owners, key).select("conv_id", "depth", "owner", "parent_owner", (F.col("depth") == F.col("length")).alias("ends"))
    first = ids.agg(F.min("conv_id")).scalar()
    turnless = ids.join(lengths, "conv_id", "left_anti")
    ways = ways.unionByName(
        turnless.select(
            "conv_id", F.lit(0).alias("depth"), first.alias("owner"), F.lit(None).alias("parent_owner"), F.lit(True).alias("ends")
        )
    )
    return settle(nodes, "trie-nodes"), settle(ways, "trie-ways")


def subtree_sums(nodes: DataFrame, ways: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over every node's subtree: columns conv_id, depth and ``values``."""
    added = [f"{v}_added" for v in values]
    result = [*NODE, *values]
    steps = ways.select("conv_id", F.col("depth").alias("next"), F.col("owner").alias("child"), F.col("parent_owner").alias("above"))
    whole = F.struct(F.lit(0).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    left = nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "size", *values,
        *(F.lit(0).cast("long").alias(a) for a in added), whole.alias("part"),
    )
    finished: list[DataFrame] = []
    while True:
        left = left.join(left.groupBy("part").agg(F.max("size").alias("total")), "part")
        finished.append(_sum_in_tasks(left.where(F.col("total") <= COMPONENT_TURNS), values, added).select(*result))
        left = settle(left.where(F.col("total") > COMPONENT_TURNS), "trie-parts")
        if left.isEmpty():
            break
        # Nodes with half the weight or more below them lie on one path from
        # the top; the lowest of them is the centroid.
        heavy = F.col("size") * 2 >= F.col("total")
        centre = left.where(heavy).groupBy("part").agg(F.min_by(F.struct(*NODE, "size"), "size").alias("centre"))
        split = (
            left.withColumn("heavy", heavy)
            .join(centre, "part")
            .withColumn("next", F.col("centre.depth") + 1)
            .join(steps, ["conv_id", "next"], "left")
            .withColumn("below", (F.col("depth") >= F.col("next")) & F.coalesce(F.col("above") == F.col("centre.conv_id"), F.lit(False)))
            .withColumn("central", (F.col("depth") == F.col("centre.depth")) & (F.col("conv_id") == F.col("centre.conv_id")))
        )
        split = settle(split, "trie-split")
        gains = split.where("below or central").groupBy("part").agg(*(F.sum(v).alias(f"{v}_gain") for v in values))
        on_path = F.col("heavy") & ~F.col("below")
        split = split.join(gains, "part").withColumns(
            {
                **{f"{v}_added": F.col(f"{v}_added") + F.when(on_path, F.col(f"{v}_gain")).otherwise(0) for v in values},
                "size": F.col("size") - F.when(on_path, F.col("centre.size")).otherwise(0),
                "part": F.when(F.col("below"), F.struct(F.col("child").alias("conv_id"), F.col("next").alias("depth"))).otherwise(F.col("part")),
            }
        )
        split = settle(split, "trie-split")
        finished.append(split.where("central").select(*NODE, *(F.col(a).alias(v) for a, v in zip(added, values))))
        left = split.where("not central").select("conv_id", "depth", "parent_conv_id", "size", *values, *added, "part")
    sums = finished[0]
    for more in finished[1:]:
        sums = sums.unionByName(more)
    return sums


def _sum_in_tasks(nodes: DataFrame, values: list[str], added: list[str]) -> DataFrame:
    """Sums over subtrees inside components that each fit a task, plus what was ``added`` for parts split off before."""
    columns = nodes.select("conv_id", "depth", "parent_conv_id", *values, *added, F.xxhash64("part").alias("part"))
    out = nodes.select(*NODE, *values).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches, "part"):
            part, conv, depth, parent = (rows[c].to_pylist() for c in ("part", "conv_id", "depth", "parent_conv_id"))
            at = {node: i for i, node in enumerate(zip(part, conv, depth))}
            sums = np.stack([rows[v].to_numpy() for v in values], axis=1)
            for i in np.argsort(-np.array(depth), kind="stable").tolist():
                above = at.get((part[i], parent[i], depth[i] - 1))
                if above is not None:
                    sums[above] += sums[i]
            sums += np.stack([rows[a].to_numpy() for a in added], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(conv), pa.array(depth), *map(pa.array, sums.T.copy())], out.names)

    return columns.repartition("part").sortWithinPartitions("part").mapInArrow(run, out)


def end_digests(ways: DataFrame) -> DataFrame:
    """Per node that conversations end at, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in pieces first; the pieces of a node are then hashed one
    after the other, so a node with any number of ends needs little memory.
    """
    node = [F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth")]
    pieces = (
        ways.where("ends")
        .groupBy(*node, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list(F.col("conv_id"))).cast("array<string>"), ",").alias("ids"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) == last:
                    digest.update(f",{ids}".encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (conv, depth), hashlib.sha256(ids.encode())
            yield rows(done)
        if last:
            yield rows([(*last, digest.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie (see ``build_trie``), from the root at depth 0.

    Columns conv_id, depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (characters that sharing turns saves in the subtree) and ends_sha256 (see
    ``end_digests``).  Turns without a conversation id are left out; without
    conversations there is no node.
    """
    nodes, ways = build_trie(turns, conversations)
    own = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}
    )
    sums = subtree_sums(own, ways, ["n_leaves", "saved_tokens"])
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    joined = nodes.withColumn("depth", F.col("depth").cast("long")).join(sums, NODE).join(end_digests(ways), NODE, "left")
    return joined.select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256")
    )
