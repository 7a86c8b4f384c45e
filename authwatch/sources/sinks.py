"""File sinks: Parquet tables, a day-partitioned login store and the CSV
export.

Writers take the target path as an argument.  Each write is one Spark job;
nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from authwatch.functions import ts_text
from authwatch.schemas import LOGINS

EXPORT_COLUMNS = ["log_id", "user_id", "event_time", "ip_address", "status"]
EXPORT_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("user_id", LongType()),
        StructField("event_time", StringType()),
        StructField("ip_address", StringType()),
        StructField("status", StringType()),
    ]
)
LOGINS_BY_DAY = StructType([*LOGINS.fields, StructField("day", DateType())])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def store_logins_by_day(logins: DataFrame, path: str) -> None:
    """Write logins partitioned by ``day``, the date part of event_time.

    Only the days present in ``logins`` are replaced (dynamic partition
    overwrite); other days stay as they were.  The rebalance hint lets
    adaptive execution split a heavy day into several files and merge light
    ones, instead of every task writing a file for every day it holds.
    """
    (
        logins.withColumn("day", F.to_date("event_time"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_logins_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``store_logins_by_day`` with its schema."""
    return spark.read.schema(LOGINS_BY_DAY).parquet(path)


def _csv_field(name: str) -> Column:
    """A field as CSV text: quoted, with inner quotes doubled, if it is empty or holds a comma, quote or line break."""
    text = ts_text(name) if name == "event_time" else F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]') | (text == ""), quoted).otherwise(F.coalesce(text, F.lit("")))


def export_logins_csv(logins: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``log_id, user_id, event_time, ip_address, status`` as CSV.

    Every part file starts with the header; lines end with CR LF; fields
    holding a comma, quote or line break are quoted with inner quotes
    doubled, and otherwise left as they are; times are written
    ``yyyy-MM-dd HH:mm:ss``.  The target folder is
    replaced.  Returns the number of records written, counted while writing.

    Lines are written as text: a CSV writer would change line breaks inside
    fields to its own.
    """
    header, end = ",".join(EXPORT_COLUMNS), "\r\n"
    counted = Observation("export")
    out = logins.select(*EXPORT_COLUMNS).observe(counted, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    # The lower 33 bits of this id number the rows of a partition, which becomes a file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    line = F.concat_ws(",", *map(_csv_field, EXPORT_COLUMNS))
    lines = out.select(F.concat(F.when(first, header + end).otherwise(""), line).alias("line"))
    lines.write.mode("overwrite").option("lineSep", end).text(path)
    rows = int(counted.get["rows"])
    if not rows:
        logins.sparkSession.createDataFrame([(header,)], "line string").write.mode("overwrite").option("lineSep", end).text(path)
    return rows


def read_logins_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text columns (ids as integers)."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
