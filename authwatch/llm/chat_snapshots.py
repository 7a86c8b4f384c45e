"""Collapsing logged snapshots of growing conversations, then rendering them.

A chat service that logs the whole conversation at every turn stores each one
many times over.  A hash of every turn prefix tells which conversations are
beginnings of longer ones; anti-joins drop those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.turns import place_turns, prefix_hashes
from authwatch.workspace import settle


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Of the conversations in ``turns`` (see ``place_turns``), those that no other one continues.

    Columns conv_id, n_turns, and n_copies, the number of conversations with
    just these turns; of these the one with the smallest id stays.
    """
    key = ["place", "h1", "h2"]
    prefixes = settle(prefix_hashes(turns).select("conv_id", *key), "chat-prefixes")
    last = F.max(F.struct(*key)).alias("last")
    whole = prefixes.groupBy("conv_id").agg(last).select("conv_id", "last.*")
    distinct = whole.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    proper = prefixes.join(whole.select("conv_id", F.col("place").alias("n")), "conv_id").where("place < n").select(*key).distinct()
    return distinct.join(proper, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Training text of every maximal conversation, one row each.

    Each turn becomes ``<|role|>``, a line feed, its text and ``<|end|>``; a
    missing role or text is empty.  Turns come in the order of ``place_turns``,
    rows that are equal once.  ``n_copies`` counts identical conversations.
    """
    turns = settle(place_turns(conversations, repeats=False), "placed-turns")
    kept = maximal_conversations(turns)
    piece = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))

    def in_order(number: str, text: str):
        return F.array_join(F.array_sort(F.collect_list(F.struct(number, text))).getField(text), "")

    # Slices are joined first, so that the last step gets few rows of each conversation.
    slices = (
        turns.join(kept, "conv_id")
        .select("conv_id", "n_turns", "n_copies", "slice", "place", piece.alias("piece"))
        .groupBy("conv_id", "n_turns", "n_copies", "slice")
        .agg(in_order("place", "piece").alias("part"))
    )
    return slices.groupBy("conv_id", "n_turns", "n_copies").agg(in_order("slice", "part").alias("chat"))
