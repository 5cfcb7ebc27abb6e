"""Replaying a stored table as a stream, in the order of its rows in the files.

One job stages the table as consecutive chunks, a file each. A file stream
source takes the oldest file first, so chunks get modification times in their
order, and reading one file per trigger replays the rows in file order,
micro-batch by micro-batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One task writes a chunk, so it has this many rows at most, however large the table.
CHUNK_ROWS = 50_000


def file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_pos`` to the rows of a scan: their 0-based position, file by file in order of path."""
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # One row per file; without the broadcast a large table would be shuffled by file, each file to one task.
    return rows.join(F.broadcast(starts), "_file").withColumn("_file_pos", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


class FileOrderStager:
    """Stages the rows of a Parquet table as consecutive chunk folders, in file order.

    ``release`` hands the next chunks to the stream, so that a replay can run
    over some of them, stop, and go on with the rest. A table smaller than
    ``chunks`` full ones is cut into that many parts.
    """

    def __init__(self, spark: SparkSession, source_path: str, folder: str, chunks: int):
        self.spark, self.folder, self.released = spark, folder.rstrip("/"), 0
        self.source = spark.read.parquet(source_path)
        width = max(1, min(CHUNK_ROWS, -(-self.source.count() // chunks)))
        rows = file_order(self.source).withColumn("_chunk", F.floor(F.col("_file_pos") / F.lit(width)))
        (rows.repartition("_chunk").sortWithinPartitions("_chunk", "_file_pos").drop("_file_pos")
         .write.partitionBy("_chunk").parquet(f"{self.folder}-staged"))
        self.first_time = int(time.time() * 1000)
        names = [s.getPath().getName() for s in self._list(f"{self.folder}-staged")]
        self.waiting = sorted(int(n.split("=")[1]) for n in names if n.startswith("_chunk="))

    @property
    def schema(self):
        return self.source.schema

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _list(self, path: str):
        return self._fs().listStatus(self._path(path))

    def write_rows(self, rows: DataFrame) -> None:
        """Stage given rows (shaped like the table) as one more chunk behind those released."""
        rows.select(*self.source.columns).coalesce(1).write.parquet(f"{self.folder}/c{self.released:08d}")
        self.released += 1

    def release(self, n: int | None = None) -> None:
        """Hand the next ``n`` chunks to the stream, or all that are left."""
        now, self.waiting = self.waiting[:n], self.waiting[n:] if n is not None else []
        fs = self._fs()
        fs.mkdirs(self._path(self.folder))
        for chunk in now:
            target = f"{self.folder}/c{self.released:08d}"
            for status in self._list(f"{self.folder}-staged/_chunk={chunk}"):
                fs.setTimes(status.getPath(), self.first_time + self.released, -1)
            fs.rename(self._path(f"{self.folder}-staged/_chunk={chunk}"), self._path(target))
            self.released += 1


def chunk_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """The staged chunks of ``folder`` as a stream, oldest file first, ``files_per_trigger`` per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/c*"))
