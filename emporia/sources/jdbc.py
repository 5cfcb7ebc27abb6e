"""The user dimension from the shop database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_dimension_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                        partition_column: str | None = None, num_partitions: int = 8,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column`` when bounds are known.

    Filters on the result are pushed to the database by the JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    return reader.load()
