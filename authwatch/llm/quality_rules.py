"""Learned decision lists that reject low-quality documents.

Each document gets a few counts.  Sequential covering then learns from labelled
documents: a rule grows by the threshold condition with the most information
gain, is pruned on rows it has not seen, and takes what it covers out of the
next rule's rows.  Only aggregated counts reach the driver.  The rules become
one Spark conditional expression, so applying them is a plain column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.workspace import settle

#: A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
NOT_CAPITALS = "[^A-Z]+"
#: What the learner looks at, each in percent of the words but for the mean word length.
FEATURES = ("symbols", "duplicate_lines", "repeats", "capitals", "word_length")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array ``words``.

    Windows are compared by 64-bit hashes.  Sorting them with their places puts
    equal ones side by side; each repeated place adds the words that the one
    before it does not already cover.
    """

    def covered(ranked: Column) -> Column:
        def hash_at(i: Column) -> Column:
            return F.try_element_at(ranked, i)["hash"]

        numbers = F.sequence(F.lit(1), F.size(ranked))
        repeated = F.filter(
            numbers,
            lambda i: (hash_at(i) == hash_at(i + 1)) | ((i > 1) & (hash_at(i) == hash_at(F.greatest(i - 1, F.lit(1))))),
        )
        places = F.array_sort(F.transform(repeated, lambda i: F.element_at(ranked, i)["place"]))
        start = F.struct(F.lit(-9).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            places,
            start,
            lambda acc, p: F.struct(p.alias("last"), (acc["total"] + F.least(p - acc["last"], F.lit(3))).alias("total")),
            lambda acc: acc["total"],
        )

    def windows(ws: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(ws) - 2),
            lambda i: F.xxhash64(F.element_at(ws, i), F.element_at(ws, i + 1), F.element_at(ws, i + 2)),
        )

    def ranked(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

    def when_any(hashes: Column) -> Column:
        nothing = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(nothing, F.lit(0).cast("long")).otherwise(let(ranked(hashes), covered))

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(windows(words), when_any))


def text_counts(text: Column) -> Column:
    """The counts the rules build on, as a struct of long.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (see ``repeated_words``) and n_capitals (A to Z).  A null text counts as
    empty.
    """

    def length_without(whole: Column, pattern: str) -> Column:
        return F.length(F.regexp_replace(whole, pattern, "")).cast("long")

    def of(parts: Column) -> Column:
        whole, words, lines = parts["text"], parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            length_without(whole, SPACE).alias("word_chars"),
            length_without(whole, NOT_SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            length_without(whole, NOT_CAPITALS).alias("n_capitals"),
        )

    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines")), of)


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or more than half of the words inside repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def features(counts: Column) -> dict[str, Column]:
    """The learner's features as whole numbers."""
    words = F.greatest(counts["n_words"], F.lit(1))

    def percent(count: str) -> Column:
        return F.floor(100 * counts[count] / words).cast("int")

    length = F.floor(10 * counts["word_chars"] / words).cast("int")
    values = (percent("n_symbols"), percent("n_dup_lines"), percent("n_repeat_words"), percent("n_capitals"), length)
    return dict(zip(FEATURES, values))


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least (``above``) or at most ``threshold``."""

    feature: str
    above: bool
    threshold: int

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _matches(rule: Rule, values: dict[str, Column]) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column(values)
    return found


def _gain(bad: float, good: float, bad0: float, good0: float) -> float:
    """Information gained on the bad rows when a condition leaves ``bad`` and ``good`` of ``bad0`` and ``good0``."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0)))


def _best_condition(rows: DataFrame, columns: dict[str, Column]) -> tuple[float, Condition] | None:
    """The condition with the most gain over ``rows`` (features and ``bad``), found from one count per feature and value."""
    pairs = F.explode(F.array(*(F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in columns.items())))
    counts = (
        rows.select(pairs.alias("p"), "bad")
        .groupBy("p.feature", F.greatest(F.least("p.value", F.lit(1000)), F.lit(0)).alias("value"))
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        .orderBy("feature", "value")
        .collect()
    )
    best: tuple[float, Condition] | None = None
    for name in columns:
        own = [(r["value"], r["bad"], r["n"] - r["bad"]) for r in counts if r["feature"] == name]
        bad0, good0 = sum(r[1] for r in own), sum(r[2] for r in own)
        for above, order in ((True, own[::-1]), (False, own)):
            bad = good = 0
            for value, b, g in order[:-1]:
                bad, good = bad + b, good + g
                gain = _gain(bad, good, bad0, good0)
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = gain, Condition(name, above, value)
    return best


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.97, min_rows: int = 5
) -> list[Rule]:
    """An ordered list of rules that pick out rows with ``bad`` = 1.

    ``labelled`` has ``doc_id``, ``counts`` (see ``text_counts``) and ``bad`` (0
    or 1; rows where it is null are left out).  Two thirds of the rows grow rules and the
    rest prune them.  A rule counts only if it covers ``min_rows`` rows and, on
    the pruning rows, at least ``min_precision`` of what it covers is bad;
    learning ends at the first that does not.  Without rows there are no rules.
    """
    values = features(F.col("counts"))
    rows = settle(
        labelled.select(
            *(c.alias(n) for n, c in values.items()),
            F.col("bad").cast("int").alias("bad"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        ),
        "labelled-counts",
    ).where("bad is not null")
    columns = {n: F.col(n) for n in values}
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            found = _best_condition(left.where(~F.col("held") & _matches(rule, columns)), columns)
            if found is None:
                break
            rule += (found[1],)
        if not rule:
            break
        # Each shorter form of the rule on rows that did not grow it.
        forms = [rule[:n] for n in range(1, len(rule) + 1)]
        sums = [F.sum(F.when(_matches(f, columns), x).otherwise(0)) for f in forms for x in (F.col("bad"), F.lit(1))]
        covered = [v or 0 for v in left.where("held").agg(*sums).first()]
        scores = [(bad / n if n else 0.0, bad, -len(f), f) for f, bad, n in zip(forms, covered[::2], covered[1::2])]
        worthy = [s for s in scores if s[0] >= min_precision and s[1] >= min_rows]
        if not worthy:
            break
        rule = max(worthy, key=lambda s: (s[1] * (2 * s[0] - 1), s[2]))[3]
        rules.append(rule)
        left = left.where(~_matches(rule, columns))
    return rules


def verdict(rules: Sequence[Rule], counts: Column) -> Column:
    """Whether a document with these counts stays: the first rule that matches rejects it."""
    values = features(counts)
    found = None
    for rule in rules:
        matched = _matches(rule, values)
        found = F.when(matched, False) if found is None else found.when(matched, False)
    return F.lit(True) if found is None else found.otherwise(True)


def learn_from_labels(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> list[Rule]:
    """Rules against documents labelled ``quality`` = 0 that pass the base rules.

    At most ``max_labels`` labels are used, those with the smallest hashes of
    their ids, so only as many texts are looked at.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counted = texts.select("doc_id", text_counts(F.col("text")).alias("counts"), "quality")
    passed = F.when(~base_failed(F.col("counts")), F.col("quality") == 0)
    return learn_rules(counted.select("doc_id", "counts", passed.cast("int").alias("bad")))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: its counts, ``base_failed``, and ``kept``.

    A document stays if it passes the base rules and no learned rule rejects
    it.  Null and empty texts have no words and fail.  Repeated rows are judged
    each on their own, and columns other than the id and text are not read.
    """
    rules = learn_from_labels(documents, labels)
    counted = documents.select("doc_id", text_counts(F.col("text")).alias("counts"))
    counts = F.col("counts")
    return counted.select(
        "doc_id",
        *(counts[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(counts).alias("base_failed"),
        (~base_failed(counts) & verdict(rules, counts)).alias("kept"),
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, unchanged."""
    rules = learn_from_labels(documents, labels)
    return documents.where(let(text_counts(F.col("text")), lambda c: ~base_failed(c) & verdict(rules, c)))
