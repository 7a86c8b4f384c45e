"""Naming the language of texts by the nearest of several typical texts per language.

A text becomes a vector of its letter 1-, 2- and 3-grams, weighted by TF-IDF
and brought to length one.  The labelled texts of each language are clustered;
the centroids stand for its kinds of text.  A text takes the language of the
centroid with the largest cosine, and is flagged when it lies further from that
centroid than the texts it was made from.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import portions
from authwatch.workspace import settle

#: Language of texts without a letter.
UNDETERMINED = "und"
#: Labelled texts per language that centroids are made from.
FIT_TEXTS = 1000
#: Centroids per language.
CENTROIDS = 4
#: Counters that n-grams are hashed to, and the longest n-gram.
BUCKETS = 1 << 12
LONGEST = 3
#: Share of a language's texts that a centroid stands for at least.
LEAST_SHARE = 0.1
#: Characters counted at once; a longer text is counted in pieces of this length.
PIECE = 1 << 20
#: Texts whose vectors are held at once.
ROWS = 256
#: Standard deviations beyond the mean distance at which a text is flagged.
TOLERANCE = 4.0


@cache
def _letters() -> np.ndarray:
    """For every code point 2 for a letter, 1 for a mark on letters, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def gram_counts(text: str) -> np.ndarray | None:
    """How often each n-gram bucket occurs in ``text``; None for a text without a letter.

    Case does not count.  Whatever stands between words counts as one space.
    """
    counts = np.zeros(BUCKETS, np.int64)
    some = False
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = _letters()[points]
        some = some or bool((kind == 2).any())
        inside = kind > 0
        words = np.where(inside, points, 32)[inside | np.concatenate([[True], inside[:-1]])].astype(np.uint64)
        run = np.zeros(len(words), np.uint64)
        for length in range(1, LONGEST + 1):
            if length > len(words):
                break
            run = (run[: len(words) - length + 1] + words[length - 1 :] + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((run >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    return counts if some else None


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one for rows of counts."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` centroids of length one, and how far from each a text may lie.

    Starts from vectors that are far from each other; assigns and averages
    until nothing changes.  Centroids of few texts go: those tend to be texts
    with a wrong label.
    """
    centroids = vectors[:1]
    while len(centroids) < min(count, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        if nearest.min() > 1 - 1e-9:
            break
        centroids = np.vstack([centroids, vectors[nearest.argmin()]])
    own = None
    for _ in range(steps):
        before, own = own, (vectors @ centroids.T).argmax(axis=1)
        if before is not None and (before == own).all():
            break
        centroids = np.stack([vectors[own == i].mean(axis=0) for i in np.unique(own)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        own = (vectors @ centroids.T).argmax(axis=1)
    shares = np.bincount(own, minlength=len(centroids)) / len(vectors)
    centroids = centroids[shares >= min(LEAST_SHARE, shares.max())]
    near = vectors @ centroids.T
    away, own = 1 - near.max(axis=1), near.argmax(axis=1)
    inside = [away[own == i] if (own == i).any() else away for i in range(len(centroids))]
    return centroids, np.array([a.mean() + TOLERANCE * a.std() + 1e-6 for a in inside])


@dataclass
class Languages:
    """Centroids, one per row, with the language and the reach of each, and the weight of every n-gram bucket."""

    names: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame) -> Languages:
    """Learn from ``labelled``, which has text and lang; rows that lack either are left out.

    Takes ``FIT_TEXTS`` different texts of each language, picked by hash.
    """
    known = labelled.where("text is not null and lang is not null").select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    picked = known.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FIT_TEXTS)
    sample = settle(known.join(picked.select("lang", "hash"), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"]), "language-sample")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts = gram_counts(text)
                if counts is not None:
                    held += counts > 0
                    texts += 1
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([held.tolist()])], ["texts", "held"])

    parts = sample.select("text").mapInArrow(frequencies, "texts long, held array<long>").collect()
    texts = sum(p.texts for p in parts)
    idf = np.log((1 + texts) / (1 + np.sum([p.held for p in parts] or [np.zeros(BUCKETS)], axis=0))) + 1

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(gram_counts, rows.sort_values("hash")["text"]) if c is not None]
        if not counts:
            return pd.DataFrame(columns=["lang", "centroid", "reach"])
        centroids, reach = cluster(weigh(np.stack(counts), idf), CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": centroids.tolist(), "reach": reach})

    found = sample.groupBy("lang").applyInPandas(centres, "lang string, centroid array<double>, reach double").orderBy("lang").collect()
    return Languages([r.lang for r in found], np.array([r.centroid for r in found]).reshape(-1, BUCKETS), np.array([r.reach for r in found]), idf)


def identify(documents: DataFrame, languages: Languages, id_col: str = "doc_id") -> DataFrame:
    """The language of every row's whole text: ``id_col``, lang_pred, score and typical.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  ``typical``
    is false for texts further from it than those it was made from: they may be
    in a language that was not learned, or no prose.  Texts that are null or
    without a letter are ``UNDETERMINED`` with score 0, and so is everything
    when no language was learned.  Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            for at in range(0, batch.num_rows, ROWS):
                yield name(batch.slice(at, ROWS))

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [gram_counts(t) if t else None for t in batch["text"].to_pylist()]
        rows = [i for i, c in enumerate(counts) if c is not None and languages.names]
        names, score, typical = [UNDETERMINED] * len(counts), np.zeros(len(counts)), np.zeros(len(counts), bool)
        if rows:
            near = weigh(np.stack([counts[i] for i in rows]), languages.idf) @ languages.centroids.T
            best = near.argmax(axis=1)
            score[rows] = np.clip(near.max(axis=1), 0, 1)
            typical[rows] = 1 - near.max(axis=1) <= languages.reach[best]
            for i, b in zip(rows, best):
                names[i] = languages.names[b]
        return pa.RecordBatch.from_arrays([batch[0], pa.array(names), pa.array(score), pa.array(typical)], [id_col, "lang_pred", "score", "typical"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, "text").mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, typical boolean")


def held_out(id_col: str = "doc_id", parts: int = 3) -> Column:
    """Whether a row is in the one of ``parts`` parts, told apart by a checksum of the id, that is kept for testing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 1, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """The language of every document, learned from two thirds of those with a ``lang``.

    Columns as in ``identify``, after doc_id ``held_out``, which tells the
    documents that nothing was learned from.
    """
    languages = fit_languages(documents.where(~held_out()).select("text", "lang"))
    return identify(documents, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "typical")
