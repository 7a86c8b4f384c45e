"""Removing boilerplate lines that spread over many sites.

HyperLogLog sketches of the sites behind each line merge under plain
aggregation, so one shuffle of small rows estimates the spread of every line.
Where an estimate lies near its threshold, the values are counted exactly.

Copies of one document carry its lines to many sites too.  Those are not
boilerplate, so a line also has to be in as many different documents.  These
are told apart by their own text: the lines that are much rarer than that one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.workspace import settle

#: Sketches of 2**12 registers err by under 2% (one standard deviation).
SKETCH_BITS = 12
#: Estimates within this share of a threshold are settled by exact counts.
MARGIN = 0.1
#: Documents with a smaller share of text of their own are near copies: two of
#: them have at least 80% of their joint text in common.
OWN_SHARE = 1 / 9


def line_key(line: Column) -> Column:
    """A hash of the line without surrounding white space; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _widespread(rows: DataFrame, least: int, name: str, counted: tuple[str, ...] = ("site",)) -> DataFrame:
    """The keys that have at least ``least`` different values in each column of ``counted``: ``key`` and its number of ``rows``."""

    def fewest(count: Callable[[str], Column]) -> Column:
        return F.array_min(F.array(*map(count, counted))).alias("fewest")

    sketched = settle(
        rows.groupBy("key")
        .agg(fewest(lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS)))), F.count("*").alias("rows"))
        .where(F.col("fewest") >= least * (1 - MARGIN)),
        f"{name}-estimates",
    )
    clear = F.col("fewest") >= least * (1 + MARGIN)
    exact = (
        rows.join(sketched.where(~clear).select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(fewest(F.count_distinct))
        .where(F.col("fewest") >= least)
    )
    close = sketched.where(~clear).join(exact.select("key"), "key", "left_semi")
    return settle(sketched.where(clear).unionByName(close).select("key", "rows"), name)


def boilerplate_lines(documents: DataFrame, min_sites: int = 8, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """Column ``key``: the keys of lines that are on at least ``min_sites`` sites and in as many different documents.

    Documents without a site do not count, nor do those whose copies are a
    large part of all documents with the line.  Once a line is in enough
    documents, copies of one of them may account for most of its sites.
    """
    text, site = F.col(text_col), F.col(site_col).cast("string")
    pages = documents.select(site.alias("site"), F.xxhash64(text).alias("page"), text.alias("text")).where("site is not null")
    lines = settle(
        pages.select("site", "page", F.explode(F.split("text", "\n")).alias("line"))
        .select("site", "page", line_key(F.col("line")).alias("key"), F.length("line").alias("size"))
        .where("key is not null"),
        "lines",
    )
    spread = _widespread(lines, min_sites, "spread-lines")
    return _widespread(_with_own_text(lines, spread), min_sites, "boilerplate-lines", ("site", "other")).select("key")


def _with_own_text(lines: DataFrame, spread: DataFrame) -> DataFrame:
    """Each ``key`` of ``spread`` on each page that holds it, with the page's ``site`` and, as ``other``, a line of its own text.

    A line's level is the logarithm of its number of rows.  A page's own text,
    as against a line, is what lies two levels or more below, so at most half as
    frequent.  Pages with too little of it are left out: they are copies.
    """
    level = F.when(F.col("rows").isNull(), -2).otherwise(F.floor(F.log2("rows"))).cast("int")
    levels = (
        lines.join(spread, "key", "left")
        .groupBy("page", "site", level.alias("level"))
        .agg(F.min("key").alias("first"), F.sum("size").alias("size"), F.collect_set(F.when(F.col("rows").isNotNull(), F.col("key"))).alias("keys"))
    )
    page = Window.partitionBy("page", "site")
    rarer = page.orderBy("level").rangeBetween(Window.unboundedPreceding, -2)
    return (
        levels.select("site", "keys", F.min("first").over(rarer).alias("other"), F.sum("size").over(rarer).alias("own"), F.sum("size").over(page).alias("all"))
        .where(F.col("own") >= F.col("all") * OWN_SHARE)
        .select("site", "other", F.explode("keys").alias("key"))
    )


def remove_boilerplate(
    documents: DataFrame, min_sites: int = 8, site_col: str = "source", text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``documents`` with boilerplate lines cut out of their texts; see ``boilerplate_lines``.

    Columns and rows stay as they are, repeated rows and null ids included; a
    null text stays null, and a text of boilerplate alone becomes empty.
    """
    boilerplate = boilerplate_lines(documents, min_sites, site_col, text_col)
    held = (
        documents.select(F.col(id_col).alias("line_owner"), F.explode(F.split(F.col(text_col), "\n")).alias("line"))
        .select("line_owner", line_key(F.col("line")).alias("key"))
        .join(boilerplate, "key", "left_semi")
        .groupBy("line_owner")
        .agg(F.collect_set("key").alias("cut_lines"))
    )
    # One column holds the whole row, so that its names cannot clash with those added here.
    text, owner = (F.col("document").getField(c) for c in (text_col, id_col))
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(F.col("cut_lines"), line_key(line)), F.lit(False)))
    cleaned = F.when(F.col("cut_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    joined = documents.select(F.struct("*").alias("document")).join(held, owner.eqNullSafe(F.col("line_owner")), "left")
    return joined.select(*((cleaned if c == text_col else F.col("document").getField(c)).alias(c) for c in documents.columns))


def line_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: its id, its number of lines, how many were boilerplate, and the text without them."""
    lines = documents.select("doc_id", "source", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    before = F.length(F.coalesce("before", F.lit("")))
    cleaned = remove_boilerplate(lines.withColumn("before", F.col("text")))
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    removed = F.when(before > F.length("text"), F.col("n_lines") - left).otherwise(0)
    return cleaned.select("doc_id", F.col("n_lines").cast("long"), removed.cast("long").alias("n_removed"), "text")
