"""Hard negatives for contrastive training: rows of another label that score close to an anchor's best matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.hyperplane_tree import build_index, search
from authwatch.workspace import settle


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """The usable rows of ``embeddings`` as id, label and vector.

    Components become whole numbers of 1/``steps``, rounded down, so that scores
    are exact and do not depend on the order of additions.  Rows without id,
    label or vector, or with a component that is missing or not finite, are left
    out.  Of rows that share an id, one with the smallest label stays.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    unusable = F.exists("value", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), value.alias("value"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("value").isNotNull() & ~unusable)
        .select("id", F.struct("label", F.transform("value", lambda x: F.floor(x * steps).cast("double")).alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.label", "row.vector")
    )


def mine_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), steps: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives in a window below the positive's score.

    ``embeddings`` has vec_id, label and embedding (see ``whole_vectors``);
    ``anchors`` says, by vec_id, which rows are anchors.  Scores are inner
    products.  An anchor's positives are its best other rows of the same label.
    Negatives have another label and score from ``window[0]`` to ``window[1]``
    percent of the positive: close enough to teach something, and not so close
    that they may be matches without a label.  Ties go to the smaller id.

    Columns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Pairs without such a negative have no row.
    """
    rows = settle(whole_vectors(embeddings, steps), "whole-vectors")
    index = build_index(rows)
    chosen = rows.withColumn("vec_id", F.col("id")).where(anchors).select("id", "label", "vector")
    everything = {"query": F.lit(0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    best = search(index, chosen.withColumnRenamed("id", "asker").withColumns(everything), positives, same_label=True)
    # Below zero no score lies in the window.
    pairs = best.where("score >= 0").select(
        F.col("asker"), F.col("rank").alias("query"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    pairs = settle(pairs, "positives")
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    asked = pairs.join(chosen.withColumnRenamed("id", "asker"), "asker").withColumns({"low": low, "high": high})
    found = search(index, asked, negatives, same_label=False)
    return found.join(pairs, ["asker", "query"]).select(
        F.col("asker").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
