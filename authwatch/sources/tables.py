"""Typed scans of the login-security tables.

Tables are read with their declared schema, never inferred.  Before the scan
the file footers are checked against that schema, so a file with a missing
column or a column of another type fails the job with an error naming the
file instead of yielding NULL-filled or re-typed rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from authwatch.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file does not fit the declared schema of its table."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Path to stream table ``name`` from: an exact-name glob, which Spark's
    file stream source accepts whether the table is one file or a folder."""
    return os.path.join(root, "{" + f"{name}.parquet" + "}")


def _problems(found: StructType, declared: StructType) -> list[str]:
    have = {f.name: f.dataType for f in found.fields}
    out = []
    for field in declared.fields:
        if field.name not in have:
            out.append(f"column {field.name} is missing")
        elif have[field.name] != field.dataType:
            out.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return out


def check_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Raise ``SchemaMismatch`` naming the first file whose footer does not
    carry every declared column with its declared type."""
    if fmt != "parquet":
        return
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        problems = _problems(merged, schema)
        files = None if not problems else spark.read.parquet(path).inputFiles()
    except Exception as exc:  # incompatible types across files
        problems, files = [str(exc).splitlines()[0]], spark.read.format("binaryFile").load(path).inputFiles()
    if not problems:
        return
    for f in sorted(files or [path]):
        try:
            own = _problems(spark.read.parquet(f).schema, schema)
        except Exception as exc:
            own = [str(exc).splitlines()[0]]
        if own:
            raise SchemaMismatch(f"{f}: " + "; ".join(own))
    raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    check: bool = True,
) -> DataFrame:
    """Scan one table with its declared schema.

    Rows come back unchanged: repeats kept, NULLs kept, text not trimmed,
    timestamps zone-less with their microseconds.
    """
    schema = schema or TABLES[name]
    if check:
        check_files(spark, path, schema, fmt)
    return spark.read.schema(schema).format(fmt).load(path)


def load(spark: SparkSession, root: str, name: str, check: bool = False) -> DataFrame:
    """Read table ``name`` from a data folder holding ``<name>.parquet``.

    A table without a declared column fails, as it would read as NULL and change
    results unseen.  One file is checked for that, with ``check`` every file."""
    path = table_path(root, name)
    problems = [] if check else _problems(spark.read.parquet(path).schema, TABLES[name])
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return read_table(spark, name, path, check=check)
