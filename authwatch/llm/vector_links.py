"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; the axis
it then lies closest to, with its sign, is its hash.  Each table joins several
such hashes into a bucket, and each vector also probes the bucket it came
closest to falling into.  Bucket mates are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.groups import compare_cells, components, into_cells
from authwatch.workspace import settle

#: Most vectors of a bucket or component that one task compares with each other.
CELL_ROWS = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int, hashes: int, seed: int = 1) -> np.ndarray:
    """Bucket numbers of each unit vector: its own and one probed per table, side by side."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    random = np.random.default_rng(seed)
    every = np.arange(n)
    out = np.empty((n, tables, 2), np.int64)
    for table in range(tables):
        code = np.full(n, table, np.int64)
        steps, margins = [], []
        for _ in range(hashes):
            turned = padded
            for signs in random.choice([-1.0, 1.0], (3, width)):
                turned = hadamard(turned * signs)
            size_of = np.abs(turned)
            best = size_of.argmax(axis=1)
            top = size_of[every, best]
            size_of[every, best] = -1
            second = size_of.argmax(axis=1)
            margins.append(top - size_of[every, second])
            axis, other = (2 * i + (turned[every, i] < 0) for i in (best, second))
            steps.append(other - axis)
            code = code * (2 * width) + axis
        weakest = np.argmin(margins, axis=0)
        place = (2 * width) ** (hashes - 1 - weakest)
        out[:, table, 0] = code
        out[:, table, 1] = code + np.array(steps)[weakest, every] * place
    return out.reshape(n, -1)


def _unit_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors that have a direction, each once: ``id`` is the smallest id of its ``weight`` equal rows."""
    v = F.col(vector_col).cast("array<double>")
    fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return (
        embeddings.where(fit & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("weight"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of length one, shorter ones filled with zeros."""
    rows = column.combine_chunks()
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    # Scaling by the largest part first keeps the squares of huge and tiny numbers finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def link_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    tables: int = 10,
    hashes: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold``.

    One row per id: ``n_links`` (other ids it is linked to), ``component_id``
    (the smallest id that links lead to) and ``kept`` (it is that id itself).
    Vectors that are null, zero or hold a null or non-finite part link with
    nothing; vectors of different length compare as if filled with zeros.
    Repeated rows count once, and rows without an id are left out.  Equal
    vectors are compared once for all of them.

    Hashing finds which components there are; inside a component, all pairs
    are compared, so no link of a found component is missed.
    """
    unit = settle(_unit_vectors(embeddings, id_col, vector_col), "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = buckets(_matrix(pa.chunked_array([batch["vector"]])), tables, hashes)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([batch["id"], batch["weight"], batch["vector"], lists], names)

    schema = T.StructType([*unit.select("id", "weight", "vector").schema, T.StructField("buckets", T.ArrayType(T.LongType()))])
    names = schema.names
    members = unit.select("id", "weight", "vector").mapInArrow(hashed, schema)
    members = members.select("id", "weight", "vector", F.explode("buckets").alias("bucket"))

    def near(rows: pa.Table) -> np.ndarray:
        m = _matrix(rows["vector"])
        return m @ m.T >= threshold

    def linked(rows: DataFrame, group: str) -> DataFrame:
        sizes = rows.groupBy(group).agg(F.count("*").alias("size"))
        return compare_cells(into_cells(rows, group, "id", sizes, CELL_ROWS), near)

    found = components(linked(members, "bucket"), "id", "lowest")
    found = settle(found, "vector-components")
    counts = linked(unit.join(found, "id"), "component").groupBy("id").agg(F.sum("links").alias("links"))
    classes = unit.join(found, "id", "left").join(counts, "id", "left").select(
        "vector",
        F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
    )
    rows = embeddings.select(F.col(id_col).cast("long").alias(id_col), F.col(vector_col).cast("array<double>").alias("vector"))
    return (
        rows.where(F.col(id_col).isNotNull())
        .join(classes, "vector", "left")
        .groupBy(id_col)
        .agg(F.max(F.coalesce("links", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", id_col)).alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
