"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

Chosen-path join: every text has a signature of sampled tokens, the least
hashes of its n-gram set under many hash functions.  A run splits the texts by
one of these positions.  Buckets that stay large are split again on further
positions, unless most of their texts stay together, which shows that they are
alike; small and alike buckets are compared member by member.  Runs are
repeated until texts of the wanted similarity meet with the target recall.
Texts found alike are then compared by their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.groups import compare_cells, components, into_cells
from authwatch.llm.tables import portions
from authwatch.workspace import settle
from authwatch.llm.words import WordHashes, mix, run_hashes

#: Length of a signature.
POSITIONS = 64
#: Buckets of up to this many texts are compared without further splits.
SMALL_BUCKET = 1024
#: Positions on which a large bucket is split at once; a pair survives with 1 - (1 - similarity)**SPLITS.
SPLITS = 4
#: Texts whose full sets one task compares with each other.
CELL_ROWS = 512
#: How far below the wanted similarity an estimate from signatures may lie (about four standard deviations).
SLACK = 0.2


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted set of hashed n-grams; a text of fewer words is one n-gram of all of them."""
    runs = run_hashes(words, min(size, len(words))) if len(words) else words
    runs = np.sort(runs)
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs


def signature(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least value of each hash function over ``items``."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):
        least = np.minimum(least, (items[None, at : at + 4096] * seeds[:, None]).min(axis=1))
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def _signed(documents: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per text with words: id, two digests of its n-gram set, and its signature as bytes."""
    kinds = [("id", T.LongType()), ("set1", T.LongType()), ("set2", T.LongType()), ("signature", T.BinaryType())]
    schema = T.StructType([T.StructField(n, k) for n, k in kinds])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        seeds = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in portions(batches, text_col):
            flat, starts = known.of(batch[1].to_pylist())
            ids, sums, marks = [], [], []
            for i, a, b in zip(batch[0].to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                if a == b:
                    continue
                own = shingles(flat[a:b], size)
                ids.append(i)
                sums.append((own.sum(), mix(own).sum()))
                marks.append(signature(own, seeds).tobytes())
            pair = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [pa.array(ids, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def _alike(similarity: float):
    """Compares a cell by the share of equal signature bytes."""

    def compare(rows: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        need = (similarity - SLACK) * marks.shape[1]
        equal = np.zeros((len(marks), len(marks)), np.uint8)
        for column in marks.T:
            equal += column[:, None] == column[None, :]
        return equal >= need

    return compare


def _similar(similarity: float):
    """Compares a cell by full n-gram sets."""

    def compare(rows: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in rows["items"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        new = np.concatenate([[True], flat[1:] != flat[:-1]])
        item = np.cumsum(new) - 1
        shared = np.bincount(item)[item] > 1
        item, owner = np.unique(item[shared], return_inverse=True)[1], owner[shared]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(item.max(initial=-1)) + 1, 8192):
            a, b = np.searchsorted(item, [at, at + 8192])
            held = np.zeros((len(sets), int(item[b - 1]) - at + 1), np.float32)
            held[owner[a:b], item[a:b] - at] = 1
            both += held @ held.T
        return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3

    return compare


def _candidates(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (``id``, ``lowest``) between texts that their signatures show to be alike."""
    runs = min(POSITIONS, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))
    numbers = F.array(*(F.lit(r) for r in range(runs)))
    value = F.substring("signature", 4 * F.col("run") + 1, F.lit(4))
    # One byte of each position tells two texts apart well enough from here on.
    sketch = F.unhex(F.regexp_replace(F.hex("signature"), "(..)......", "$1"))
    nodes = texts.select("id", "weight", "signature", sketch.alias("sketch"), F.explode(numbers).alias("run")).select(
        "id", "weight", "sketch", F.xxhash64("run", value).alias("node"), F.lit(0).cast("long").alias("parent_size")
    )
    found = None
    while True:
        sizes = settle(nodes.groupBy("node").agg(F.count("*").alias("size"), F.max("parent_size").alias("parent")).where("size > 1"), "buckets")
        done = (F.col("size") <= SMALL_BUCKET) | (2 * F.col("size") >= F.col("parent")) & (F.col("parent") > 0)
        links = compare_cells(into_cells(nodes, "node", "id", sizes.where(done).select("node", "size"), SMALL_BUCKET), _alike(similarity))
        links = settle(links.select("id", "lowest").where("id != lowest").distinct(), "alike")
        found = links if found is None else found.unionByName(links)
        large = sizes.where(~done).select("node", "size")
        if large.isEmpty():
            return found
        # Which positions a bucket is split on depends on the bucket alone.
        position = F.pmod(F.xxhash64("node", "split"), F.lit(POSITIONS)).cast("int")
        nodes = settle(
            nodes.join(large, "node")
            .withColumn("split", F.explode(F.array(*(F.lit(s) for s in range(SPLITS)))))
            .select(
                "id",
                "weight",
                "sketch",
                F.xxhash64("node", "split", F.substring("sketch", position + 1, F.lit(1))).alias("node"),
                F.col("size").alias("parent_size"),
            ),
            "split-buckets",
        )


def near_duplicate_classes(
    documents: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.9999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard similarity of at least ``similarity``.

    One row per id: ``n_links`` (other ids it is linked to), ``class_id`` (the
    smallest id that links lead to) and ``kept`` (it is that id itself).  Words
    are runs of characters other than ASCII white space.  Texts without words
    link with nothing; a text of fewer than ``size`` words is one n-gram.
    Repeated rows count once, and rows that share an id should share their text;
    rows without an id are left out.  Texts with equal sets are compared once for all of them.
    """
    signed = settle(_signed(documents, id_col, text_col, size), "signatures")
    texts = signed.groupBy("set1", "set2").agg(
        F.min("id").alias("id"), F.count_distinct("id").alias("weight"), F.min("signature").alias("signature")
    )
    texts = settle(texts, "distinct-texts")
    alike = settle(components(_candidates(texts, similarity, recall), "id", "lowest"), "alike-components")

    schema = T.StructType([*alike.schema, T.StructField("weight", T.LongType()), T.StructField("items", T.BinaryType())])
    names = schema.names

    def itemize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches, "text"):
            flat, starts = known.of(batch["text"].to_pylist())
            items = [shingles(flat[a:b], size).tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["component"], batch["weight"], pa.array(items, pa.binary())], names)

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    members = alike.join(texts.select("id", "weight"), "id").join(source, "id").select("id", "component", "weight", "text")
    members = members.dropDuplicates(["id"]).mapInArrow(itemize, schema)
    sizes = alike.groupBy("component").agg(F.count("*").alias("size"))
    links = settle(compare_cells(into_cells(members, "component", "id", sizes, CELL_ROWS), _similar(similarity)), "similar")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        texts.join(counts, "id", "left")
        .join(components(links, "id", "lowest"), "id", "left")
        .select(
            "set1",
            "set2",
            F.coalesce("component", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
        )
    )
    placed = signed.select("id", "set1", "set2").join(classes, ["set1", "set2"]).select("id", "links", "component")
    rows = source.where("id is not null").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return (
        rows.unionByName(placed)
        .groupBy(F.col("id").alias(id_col))
        .agg(F.max("links").alias("n_links"), F.min("component").alias("class_id"))
        .withColumn("kept", F.col(id_col) == F.col("class_id"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller id; rows without an id stay."""
    copies = near_duplicate_classes(documents).where("not kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti")
