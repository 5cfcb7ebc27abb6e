"""Global 1-based ranking without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the row's 1-based position in ``order`` across the whole DataFrame.

    Rows are range-partitioned and sorted on ``order``, then checkpointed to
    the shared checkpoint folder so partitions are fixed. Only the row count
    of each partition (one number per partition) reaches the driver; each row
    then adds its partition's offset to its position inside the partition.
    ``order`` must be a total order for ranks to be reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    counts = ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets += [F.lit(row["pid"]), F.lit(running)]
        running += row["count"]
    if not offsets:
        return ordered.withColumn(rank_col, F.lit(None).cast("int"))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)
    return ordered.withColumn(rank_col, (F.create_map(*offsets)[pid] + local + 1).cast("int"))
