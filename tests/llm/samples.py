"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(2, 6))) for _ in range(count)]


def texts() -> list[str | None]:
    """Null, empty, short, long, repeated and overlapping texts."""
    base = words(1, 120)
    edited = [*base[:60], "changed", *base[61:]]
    passage = words(2, 70)
    return [
        None,
        "",
        " \n\t ",
        "one",
        " ".join(base),
        " ".join(base),
        " ".join(edited),
        " ".join(words(3, 40) + passage + words(4, 40)),
        "\n".join([" ".join(words(5, 30)), " ".join(passage), " ".join(words(6, 10))]),
        " ".join(passage * 3),
        "x" * 50_000,
        " ".join(words(7, 9000)),
        "it's　odd  text\r\n<|endoftext|> ½ \x1c ΟΔΟΣ aaaa!!!",
    ]


def documents(spark, rows: list[str | None] | None = None):
    """``rows`` as documents with ids from 0, a column that shares a result's name, and null in the others."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, f"site{i % 3}", None, "own") for i, t in enumerate(rows)], DOCUMENTS)


def with_repeats(df):
    """``df`` with every row twice, and one row without an id."""
    lone = df.where("doc_id = 4").selectExpr("cast(null as long) doc_id", *df.columns[1:])
    return df.unionByName(df).unionByName(lone)
