"""Stored tables: plain Parquet, partitioned by day, written idempotently.

Two layouts are used:

* A **whole table** is written with dynamic partition overwrite, so writing
  the same input again replaces exactly the same day partitions.
* A **keyed batch store** receives one write per (micro-)batch under
  ``batches/<day>=D/batch_id=N`` of its newest generation. A retried batch
  overwrites its own folders, so a retry is harmless. Readers keep one row per
  key (the largest order columns). Compaction starts a new generation with
  that view as its snapshot, and a rebuild starts one without; older
  generations are left in place but never read again.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.operators.orders import latest_per_key
from emporia.sources.tables import path_exists, stored_table_ready


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table; without rows if nothing was written yet.

    Its schema is given, since a table written without rows has no file to take it from.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet",
                replace_partitions_only: bool = False) -> None:
    """Write a table, replacing what was there.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced (an incremental day load); otherwise the whole table is.
    """
    mode = "dynamic" if replace_partitions_only else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def write_day(df: DataFrame, path: str, day_column: str, day: dt.date) -> None:
    """Replace one day of a table partitioned by ``day_column``, also by no rows; other days stay untouched."""
    df.drop(day_column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_column}={day.isoformat()}")


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


class KeyedStore:
    """A table kept as per-batch keyed writes plus compacted snapshots.

    ``schema`` can be the column names alone; types then come from the written
    files, so there must be some before the first read.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str], schema: str | list[str],
                 partition_col: str | None, smallest: bool = False):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.partition_col = key, order, partition_col
        self.columns = StructType.fromDDL(schema).names if isinstance(schema, str) else schema
        self.smallest = smallest

    def _generation(self) -> int:
        """The newest generation whose snapshot or rebuild was written to its end; 0 before there is one."""
        found = [int(m.group(1)) for d in _list_dirs(self.spark, self.path) if (m := re.fullmatch(r"generation=(\d+)", d))
                 and any(stored_table_ready(self.spark, f"{self.path}/{d}/{part}") for part in ("snapshot", "batches"))]
        return max(found, default=0)

    def _folder(self, part: str, generation: int | None = None) -> str:
        return f"{self.path}/generation={self._generation() if generation is None else generation}/{part}"

    @property
    def batches_path(self) -> str:
        return self._folder("batches")

    def write_batch(self, df: DataFrame, batch_id: int, replace_all: bool = False) -> None:
        """Write one batch; writing the same batch again replaces only its own folders.

        ``replace_all`` replaces every stored row instead, for a batch job
        that rebuilds the whole store in one write.
        """
        rows = df.select(*self.columns).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        self.write_batches(rows, replace_all)

    def write_batches(self, rows: DataFrame, replace_all: bool = False) -> None:
        """Write rows that carry their own ``batch_id`` column."""
        parts = [self.partition_col, "batch_id"] if self.partition_col else ["batch_id"]
        target = self._folder("batches", self._generation() + 1 if replace_all else None)
        mode = "static" if replace_all else "dynamic"
        (rows.select(*self.columns, "batch_id").write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(*parts).parquet(target))

    def read(self) -> DataFrame:
        """One row per key: the row with the largest order columns over the snapshot and the batches after it."""
        generation = self._generation()
        reader = self.spark.read.schema(self.schema) if isinstance(self.schema, str) else self.spark.read
        parts = [reader.parquet(folder).select(*self.columns) for part in ("snapshot", "batches")
                 if path_exists(self.spark, folder := self._folder(part, generation))]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(rows, self.key, self.order, self.columns, self.smallest)

    def compact(self) -> None:
        """Write what readers see as the snapshot of a new generation, which later batches join.

        All rows go along, also of open days and without a day. Readers list
        only the new generation from then on. Run it between batches: one
        written meanwhile would stay in the old generation.
        """
        write_table(self.read(), self._folder("snapshot", self._generation() + 1), self.partition_col)


class VersionedTable:
    """A table replaced by writing a new numbered version; readers take the newest complete one.

    Used where a job must read the stored table and write its merged
    successor: the new version never overwrites the files being read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def latest(self) -> int | None:
        ids = [int(m.group(1)) for d in _list_dirs(self.spark, self.path)
               if (m := re.fullmatch(r"v=(\d+)", d)) and stored_table_ready(self.spark, f"{self.path}/{d}")]
        return max(ids) if ids else None

    def read(self) -> DataFrame | None:
        v = self.latest()
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}")

    def write_next(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        v = self.latest()
        target = f"{self.path}/v={0 if v is None else v + 1}"
        write_table(df, target, partition_by)
        return self.spark.read.parquet(target)
