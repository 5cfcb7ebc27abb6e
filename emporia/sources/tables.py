"""Input tables of the warehouse, one Parquet dataset each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES = ("log_posts", "binlog_entries", "user_info", "sku_info", "base_province",
          "search_dictionary", "search_requests")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir``; filters and projections push into the scan."""
    accept_repeated_members(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def accept_repeated_members(spark: SparkSession) -> None:
    """Let a JSON object name a member twice, as log bodies may; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def covered_input(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A short tag of the tables' present files: it changes whenever a file is added, removed or rewritten.

    Stored tables carry the tag of what they were built from in their path, so
    a changed input never meets an outdated table.
    """
    jvm, found = spark.sparkContext._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{name}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_table_ready(spark: SparkSession, path: str | None) -> bool:
    """True when a table was completely written at ``path`` (its ``_SUCCESS`` marker exists)."""
    return bool(path) and path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
