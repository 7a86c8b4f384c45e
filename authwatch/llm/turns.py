"""The turns of logged conversations: their places, and a hash of every beginning.

A conversation may hold any share of all rows.  Range partitioning cuts the
turns, in order, into slices that tasks can hold; figures that run along a
conversation are sums within its slices plus the totals of the slices before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.workspace import settle

#: Characters of a role or text that tell apart where slices begin.
BOUND_CHARS = 64


def _before(slices: DataFrame, values: list[str]) -> DataFrame:
    """For each conversation's slices, the sums of ``values`` over the slices before."""
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values]
    return slices.select("conv_id", "slice", *sums)


def place_turns(conversations: DataFrame, repeats: bool = True) -> DataFrame:
    """Each turn with its ``place`` in its conversation, from 1, and the ``slice`` that holds it.

    Turns are ordered by number, a missing one first; turns with the same
    number by role and text.  Without ``repeats``, rows that are equal
    count once.  Rows without a conversation id are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    if not repeats:
        turns = turns.distinct()
    bounds = ["conv_id", "turn", *(F.left(c, F.lit(BOUND_CHARS)) for c in ("role", "text"))]
    turns = settle(turns.repartitionByRange(*bounds).withColumn("slice", F.spark_partition_id()), "chat-turns")
    counts = _before(turns.groupBy("conv_id", "slice").agg(F.count("*").alias("turns")), ["turns"])
    order = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    placed = turns.withColumn("rank", F.row_number().over(order)).join(counts, ["conv_id", "slice"])
    return placed.select("conv_id", "slice", "turn", "role", "text", (F.col("rank") + F.col("turns_before")).alias("place"))


def prefix_hashes(turns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per turn of ``turns`` (see ``place_turns``), two numbers that stand for the conversation up to it.

    Columns conv_id, place, h1 and h2, the hash of the turn alone as own1 and
    own2, and those in ``keep``.  A beginning's hash is the sum of its turns'
    hashes, each bound to its place, so it needs no fold over a conversation.
    """
    parts = [F.col("place"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    own = {f"own{seed}": F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") for seed in (1, 2)}
    hashed = turns.select("conv_id", "slice", "place", *keep, *(h.alias(name) for name, h in own.items()))
    before = _before(hashed.groupBy("conv_id", "slice").agg(*(F.sum(h).alias(h) for h in own)), list(own))
    running = Window.partitionBy("conv_id", "slice").orderBy("place")
    sums = {f"h{seed}": (F.sum(f"own{seed}").over(running) + F.col(f"own{seed}_before")).cast("decimal(38,0)") for seed in (1, 2)}
    return hashed.join(before, ["conv_id", "slice"]).select("conv_id", "place", *(s.alias(name) for name, s in sums.items()), *own, *keep)
