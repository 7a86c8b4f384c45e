"""Cutting passages that repeat what a document with a smaller id already says.

The suffixes of all texts are far too many to sort, so they are dealt out by a
prefix first.  The least 8-word hash inside a window of 50 words is the same
wherever the window stands; it anchors the window, and neighbouring windows
mostly share their anchor.  Stretches of windows with one anchor and equal
words need no tree: all but the first document repeat them.  Only anchors that
stand in different surroundings go on, and their stretches form groups that
each fit one task.  There a suffix tree over the stretches shows, as its nodes
of depth 50, which windows repeat.  An anchor with too many surroundings for one
task takes the whole window as its prefix instead, where a group is a single
node and a plain minimum answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.groups import whole_groups
from authwatch.llm.tables import portions, unused
from authwatch.workspace import settle
from authwatch.llm.words import STEP, WordHashes, mix, run_hashes

#: Words of an anchor.
ANCHOR = 8
#: Surroundings of one anchor that a task takes into one tree.
GROUP_ROWS = 20_000
#: Low bits of an anchor's key that hold its place in a batch.
PLACE_BITS = np.uint64(28)


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, k) for n, k in kinds.items()])


PLACES = _schema(
    anchor=T.LongType(), stretch=T.LongType(), id=T.LongType(), row=T.LongType(), start=T.IntegerType(), windows=T.IntegerType()
)
CONTENTS = _schema(anchor=T.LongType(), id=T.LongType(), row=T.LongType(), start=T.IntegerType(), words=T.BinaryType())
RANGES = _schema(row=T.LongType(), start=T.IntegerType(), windows=T.IntegerType())


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def stretches(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows with the same anchor, in texts laid end to end.

    For each: its text, first window (counted from the text's start), number of
    windows, the anchor's hash, and a hash of all its words.
    """
    n = len(words) - window + 1
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if n < 1:
        return (np.zeros(0, np.int64),) * 5
    grams = run_hashes(words, ANCHOR)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    width, span = window - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    inside = text[:n] == text[window - 1 :]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1])
    first = np.flatnonzero(change & inside)
    ends = np.flatnonzero(np.append(change[1:] | ~inside[1:], True) & inside) + 1
    place = first + ((least[first] - first.astype(np.uint64)) & low).astype(np.int64)
    # Sums of words times powers; dividing by the first power makes them the same at every place.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(int(STEP), len(words)), dtype=np.uint64)])
    back = _powers(pow(int(STEP), -1, 2**64), len(words))
    content = mix((sums[ends + window - 1] - sums[first]) * back[first] + (ends - first).astype(np.uint64))
    return text[first], first - starts[text[first]], ends - first, grams[place], content


def repeated_windows(contents: list[np.ndarray], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each of ``contents`` (words), which of its windows also start in one with a smaller id.

    Ranking the suffixes by twice as many words each time names the nodes of
    their suffix tree at depth 1, 2, 4 and so on, up to ``window``.
    """
    sizes = np.array([len(c) for c in contents])
    node = np.unique(np.concatenate(contents), return_inverse=True)[1].astype(np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        pairs = node[:-step] * (node.max() + 1) + node[step:]
        node, depth = np.unique(pairs, return_inverse=True)[1], depth + step
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    valid = np.flatnonzero(np.arange(len(node)) + window <= ends[owner[: len(node)]])
    node, owner = node[valid], owner[valid]
    lowest = np.full(int(node.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, node, ids[owner])
    return np.split(lowest[node] < ids[owner], np.cumsum(sizes - window + 1)[:-1])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _places(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches, "text"):
            text, start, windows, anchor, content = stretches(*known.of(batch["text"].to_pylist()), window)
            ids, rows = (batch[c].to_numpy()[text] for c in ("id", "row"))
            columns = [anchor.view(np.int64), content.view(np.int64), ids, rows, start.astype(np.int32), windows.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], PLACES.names)

    return texts.select("id", "row", "text").mapInArrow(run, PLACES)


def _contents(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The words of each of ``places``, as 64-bit hashes."""
    wanted = places.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches, "text"):
            words, starts = known.of(batch["text"].to_pylist())
            out: list[tuple] = []
            for i, row, first, wants in zip(
                batch["id"].to_pylist(), batch["row"].to_pylist(), starts.tolist(), batch["wanted"].to_pylist()
            ):
                for w in wants:
                    at = first + w["start"]
                    out.append((w["anchor"], i, row, w["start"], words[at : at + w["windows"] + window - 1].tobytes()))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], CONTENTS.names)

    arrow = pa.schema([("a", pa.int64()), ("i", pa.int64()), ("r", pa.int64()), ("s", pa.int32()), ("w", pa.binary())])
    return texts.join(wanted, "row").select("id", "row", "text", "wanted").mapInArrow(run, CONTENTS)


def _by_tree(contents: DataFrame, window: int) -> DataFrame:
    """Ranges of repeated windows, from one suffix tree for each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches, "anchor"):
            words = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
            found = [_runs(f) for f in repeated_windows(words, rows["id"].to_numpy(), window)]
            counts = [len(f[0]) for f in found]
            starts = np.concatenate([f[0] for f in found]) + np.repeat(rows["start"].to_numpy(), counts)
            columns = [np.repeat(rows["row"].to_numpy(), counts), starts.astype(np.int32), np.concatenate([f[1] for f in found]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], RANGES.names)

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, RANGES)


def _by_window(contents: DataFrame, window: int) -> DataFrame:
    """The same for anchors with too many surroundings: every window is a group of its own."""
    schema = _schema(node=T.LongType(), id=T.LongType(), row=T.LongType(), start=T.IntegerType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [run_hashes(np.frombuffer(w, np.uint64), window).view(np.int64) for w in batch["words"].to_pylist()]
            counts = [len(n) for n in nodes]
            starts = [s + np.arange(c, dtype=np.int32) for s, c in zip(batch["start"].to_pylist(), counts)]
            columns = [
                np.concatenate([np.zeros(0, np.int64), *nodes]),
                *(np.repeat(batch[c].to_numpy(), counts) for c in ("id", "row")),
                np.concatenate([np.zeros(0, np.int32), *starts]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.names)

    nodes = settle(contents.mapInArrow(run, schema), "windows")
    lowest = nodes.groupBy("node").agg(F.min("id").alias("lowest"))
    return nodes.join(lowest, "node").where("id > lowest").select("row", "start", F.lit(1).alias("windows"))


def cut_repeats(documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the words that repeat a document with a smaller id.

    A word goes if it stands in ``window`` consecutive words that also stand, in
    this order, in a document with a smaller id.  All documents are compared as
    they came, not as they are left.  Words are runs of characters other than
    ASCII white space; what stays keeps the white space after it, and a text
    with no repeats stays as it is.  Adds ``n_words`` (before) and
    ``n_removed``; columns already named so are replaced.

    Texts of one id do not count as repeats of each other.  Null texts stay
    null, and rows without an id neither lose words nor take them from others.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    row_col, cuts_col = (unused(name, documents.columns) for name in ("passage_row", "passage_cuts"))
    rows = documents.select(*kept, F.xxhash64(id_col, text_col).alias(row_col))
    texts = rows.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(row_col).alias("row")
    )
    places = settle(_places(texts, window), "passages")
    classes = places.groupBy("anchor", "stretch").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    anchors = classes.groupBy("anchor").agg(
        F.count("*").alias("surroundings"), F.min("first").alias("lowest"), F.max("last").alias("highest")
    )
    shared = classes.join(anchors.where("lowest < highest"), "anchor").select("anchor", "stretch", "first", "surroundings")
    known = settle(
        places.join(shared, ["anchor", "stretch"])
        .where("id > first or surroundings > 1")
        .select("anchor", "row", "start", "windows", "surroundings", (F.col("id") > F.col("first")).alias("whole")),
        "shared-passages",
    )
    open_places = known.where("not whole").select("anchor", "row", "start", "windows", "surroundings").distinct()
    few = _by_tree(_contents(texts, open_places.where(F.col("surroundings") <= GROUP_ROWS), window), window)
    many = _by_window(_contents(texts, open_places.where(F.col("surroundings") > GROUP_ROWS), window), window)
    ranges = known.where("whole").select("row", "start", "windows").unionByName(few).unionByName(many)
    cuts = ranges.groupBy(F.col("row").alias(row_col)).agg(F.collect_list(F.struct("start", "windows")).alias(cuts_col))

    schema = T.StructType([*documents.select(*kept).schema, *_schema(n_words=T.LongType(), n_removed=T.LongType())])
    between = re.compile(rb"([\x20\x09-\x0D]+)")

    def cut(text: str | None, wanted: list[dict] | None) -> tuple[str | None, int, int]:
        raw = text.encode() if text else b""
        words = len(raw.split())
        if not wanted:
            return text, words, 0
        gone = np.zeros(words + 1, np.int64)
        for w in wanted:
            gone[w["start"]] += 1
            gone[w["start"] + w["windows"] + window - 1] -= 1
        stays = (np.cumsum(gone)[:-1] == 0).tolist()
        parts = between.split(raw)  # words and the white space between them, in turn
        lead = 0 if parts[0] else 2
        left = [parts[lead + 2 * i] + b"".join(parts[lead + 2 * i + 1 : lead + 2 * i + 2]) for i, s in enumerate(stays) if s]
        return b"".join(left).decode(), words, words - len(left)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text_col):
            done = [cut(t, w) for t, w in zip(batch[text_col].to_pylist(), batch[cuts_col].to_pylist())]
            new = [pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            columns = [new[0] if c == text_col else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *new[1:]], schema.names)

    return rows.join(cuts, row_col, "left").select(*kept, cuts_col).mapInArrow(run, schema)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: its id, words before, words cut, and a digest of the words that stay."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return cut_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    )
