"""Tables derived from an input that keeps getting new files, each of which is read once.

A load derives rows from the input files that no earlier load covers, appends
them in a folder of its own, and then stores the list of those files. A load
counts only once its list is written, so one that was cut off is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.store import read_stored

FILE_SCHEMA = "file string, size bigint, modified timestamp"
# Files of one load; a larger backlog takes several, so that the driver never holds more names.
FILES_A_LOAD = 10_000


def input_files(spark: SparkSession, source: str) -> DataFrame:
    """Name, size and time of each Parquet file of an input, listed by Spark without opening any."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true").load(source)
    return listed.select(F.col("path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


class CoveredTable:
    """Rows that ``derive`` makes of the input files at ``source``, one input row at a time."""

    def __init__(self, spark: SparkSession, source: str, path: str, derive: Callable[[DataFrame], DataFrame], schema: str,
                 partition_by: str):
        self.spark, self.source, self.path = spark, source, path.rstrip("/")
        self.derive, self.schema, self.partition_by = derive, schema, partition_by

    def covered(self) -> DataFrame:
        """The files that complete loads cover, with the number of their ``load``."""
        return read_stored(self.spark, f"{self.path}/files", f"{FILE_SCHEMA}, load int")

    def refresh(self) -> int:
        """Load the files that are not covered yet; returns how many there were.

        Input files are only ever added. If a covered one was rewritten or
        removed, its rows are outdated, and a ValueError asks for a new table.
        """
        found, done = input_files(self.spark, self.source), self.covered()
        if not done.join(found, ["file", "size", "modified"], "left_anti").isEmpty():
            raise ValueError(f"{self.source} lost files that {self.path} covers; build the table in a new folder")
        last = done.agg(F.max("load")).first()[0]
        load, total = 0 if last is None else last + 1, 0
        waiting = found.join(done, "file", "left_anti").orderBy("modified", "file").limit(FILES_A_LOAD)
        while files := waiting.collect():
            rows = self.derive(self.spark.read.parquet(*[f.file for f in files]))
            rows.write.mode("overwrite").partitionBy(self.partition_by).parquet(f"{self.path}/rows/load={load}")
            self.spark.createDataFrame(files, FILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/files/load={load}")
            load, total = load + 1, total + len(files)
            waiting = found.join(self.covered(), "file", "left_anti").orderBy("modified", "file").limit(FILES_A_LOAD)
        return total

    def read(self) -> DataFrame:
        """The rows of all complete loads."""
        last = self.covered().agg(F.max("load")).first()[0]
        rows = read_stored(self.spark, f"{self.path}/rows", f"{self.schema}, load int")
        return rows.where(F.col("load") <= F.lit(last)).drop("load")
