"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from emporia.session import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result as Parquet in a new folder below ``spark.checkpoint.dir`` and read it from there."""
    path = f"{shared_dir(df.sparkSession)}/emporia/llm/{name}-{uuid.uuid4().hex}"
    # Spark deletes a finished step's shuffle files once the driver has collected its plan as garbage.
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
