"""A folder of Parquet tables written in batches.

Each table lives at ``<root>/<table>/`` and every write lands in its own
sub-folder ``batch=<id>``, written in overwrite mode: running a batch again
replaces what it wrote before, so a retried or resumed batch never adds rows
twice.  A table may also have a read-only base (for example the tables a
cluster already holds); reads return the base plus every batch that is
written in full.  A batch that spans several tables is finished once its marker
file exists; markers are written last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authwatch.schemas import TABLES


# Key column of the tables whose largest id later batches continue from.
ID_COLUMNS = {"logins": "log_id", "alerts": "alert_id", "ip_blacklist": "ip_id", "users": "user_id"}


class TableStore:
    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None,
                 schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root
        self.bases = dict(bases or {})
        self.schemas = {**TABLES, **(schemas or {})}
        self._published: dict[str, list[str]] = {}

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def batch_path(self, table: str, batch: str) -> str:
        return os.path.join(self.root, table, f"batch={batch}")

    def write(self, table: str, batch: str, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch`` of ``table``, replacing any earlier
        write of the same batch.  For keyed tables the batch's largest id is
        recorded too, so later batches need not scan the table for it."""
        out = df.select(*self.schemas[table].names)
        if table not in ID_COLUMNS:
            out.write.mode("overwrite").parquet(self.batch_path(table, batch))
            return
        seen = Observation(f"top-{table}-{batch}")
        out.observe(seen, F.max(ID_COLUMNS[table]).alias("top")).write.mode("overwrite").parquet(
            self.batch_path(table, batch)
        )
        top = seen.get["top"]
        marker = self.spark.createDataFrame([(None if top is None else int(top),)], "top long")
        marker.coalesce(1).write.mode("overwrite").parquet(self._id_path(table, f"batch={batch}"))

    def _id_path(self, table: str, part: str) -> str:
        return os.path.join(self.root, "_ids", table, part)

    def max_id(self, table: str, exclude: str | None = None) -> int:
        """Largest id of ``table`` (base and batches, leaving out batch
        ``exclude``), from the recorded per-batch maxima; the base is scanned
        once per store and its maximum recorded."""
        col = ID_COLUMNS[table]
        tops = []
        if table in self.bases:
            base_path = os.path.join(self.root, "_ids_base", table)
            if not self._exists(os.path.join(base_path, "_SUCCESS")):
                self.read_base(table).agg(F.max(col).alias("top")).write.mode("overwrite").parquet(base_path)
            tops.append(self.spark.read.schema("top long").parquet(base_path))
        batches = os.path.join(self.root, "_ids", table)
        if self._exists(batches):
            found = self.spark.read.schema("top long, batch string").option("basePath", batches).parquet(batches)
            found = found.filter(F.col("batch").isNotNull())
            if exclude is not None:
                found = found.filter(F.col("batch") != exclude)
            tops.append(found.select("top"))
        if not tops:
            return 0
        union = tops[0]
        for t in tops[1:]:
            union = union.unionByName(t)
        value = union.agg(F.max("top")).first()[0]
        return int(value) if value is not None else 0

    def read(self, table: str, exclude: str | None = None) -> DataFrame:
        """The base of ``table`` (if any) plus every batch written to it in
        full, leaving out batch ``exclude`` (a batch being rerun)."""
        schema = self.schemas[table]
        parts = []
        if table in self.bases:
            parts.append(self.spark.read.schema(schema).parquet(self.bases[table]))
        written = [self.batch_path(table, b) for b in self._written(table) if b != exclude]
        if written:
            parts.append(self.spark.read.schema(schema).parquet(*written))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _written(self, table: str) -> list[str]:
        """The batches of ``table`` whose write has ended, in ascending order."""
        fs, jvm = self._fs()
        ended = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.batch_path(table, "*"), "_SUCCESS"))
        return sorted(s.getPath().getParent().getName().removeprefix("batch=") for s in ended or [])

    def publish(self, table: str, df: DataFrame, version: str | None = None) -> None:
        """Replace a small result table as a whole; ``latest`` reads it.

        Versions are numbered; a micro-batch passes its own number, so that a
        rerun replaces what it wrote.

        Each version has its own folder, so readers always find a full one.  Of
        the versions that this object wrote, the last two stay."""
        if version is None:
            versions = self._written(table)
            version = f"{int(versions[-1]) + 1 if versions else 0:012d}"
        path = self.batch_path(table, version)
        df.write.mode("overwrite").parquet(path)
        own = self._published.setdefault(table, [])
        if path not in own:
            own.append(path)
        if len(own) > 2:
            fs, jvm = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(own.pop(0)), True)

    def latest(self, table: str, before: str | None = None) -> DataFrame:
        """The newest full version of a table written by ``publish``, of those
        before version ``before`` if given; empty if there is none."""
        versions = [v for v in self._written(table) if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.parquet(self.batch_path(table, versions[-1]))

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def open_table(self, table: str) -> str:
        """The folder of ``table``, made if nothing was written to it yet, so that streams can wait for its first batch."""
        fs, jvm = self._fs()
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.table_path(table)))
        return self.table_path(table)

    def read_written(self, table: str) -> DataFrame:
        """Only the batches written to ``table``, without its base."""
        return TableStore(self.spark, self.root, {}, self.schemas).read(table)

    def read_base(self, table: str) -> DataFrame:
        """Only the read-only base of ``table`` (empty when it has none)."""
        schema = self.schemas[table]
        if table in self.bases:
            return self.spark.read.schema(schema).parquet(self.bases[table])
        return self.spark.createDataFrame([], schema)

    def read_batch(self, table: str, batch: str) -> DataFrame:
        schema = self.schemas[table]
        return self.spark.read.schema(schema).parquet(self.batch_path(table, batch))

    def _marker(self, batch: str) -> str:
        return os.path.join(self.root, "_finished", f"batch={batch}")

    def finish(self, batch: str) -> None:
        """Record that every table of ``batch`` is written."""
        self.spark.createDataFrame([(batch,)], "batch string").write.mode("overwrite").json(self._marker(batch))

    def finished(self, batch: str) -> bool:
        return self._exists(os.path.join(self._marker(batch), "_SUCCESS"))
