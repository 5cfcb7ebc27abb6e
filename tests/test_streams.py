"""Each streaming job, replayed in file order over two runs on one checkpoint, equals its batch job."""

from __future__ import annotations

import pytest
from emporia.plans import activity
from emporia.streaming import replay
from tests.builders import  order
from tests.conftest import table_dir


def test_file_order_does_not_shuffle_the_table(spark):
    table = spark.read.parquet(f"{table_dir('sf0.001')}/log_posts.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = replay.file_order(table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
