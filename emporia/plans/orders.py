"""Order jobs: the fact table, its quarantine, current state, compaction and serving figures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DAY
from emporia.operators import ingest, orders, serving
from emporia.operators.ranking import _ROW_BITS
from emporia.plans import activity as activity_jobs
from emporia.session import shared_dir, workspace
from emporia.sources.store import KeyedStore, VersionedTable, read_stored, write_table
from emporia.sources.tables import covered_input, read_table, stored_table_ready


def _day(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted order images of the change feed."""
    return orders.order_images(read_table(spark, base_dir, "binlog_entries"))


def facts_path(spark: SparkSession, base_dir: str) -> str:
    """Where the order fact table of these inputs is stored."""
    return f"{workspace(spark, base_dir)}/order_facts-{covered_input(spark, base_dir, 'binlog_entries')}"


def build_order_facts(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the fact table partitioned by create_date and the quarantine; returns the facts as written."""
    imgs = images(spark, base_dir).persist()
    write_table(orders.order_facts(imgs), f"{path}/table", "create_date")
    write_table(orders.order_rejects(imgs), f"{path}/rejects")
    imgs.unpersist()
    return read_stored(spark, f"{path}/table", orders.FACT_SCHEMA).select(*orders.FACT_COLUMNS)


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the order fact table and its quarantine; returns the facts as written."""
    return build_order_facts(spark, base_dir, facts_path(spark, base_dir))


def facts(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """The order fact table: the stored one when it exists, else derived from the change feed."""
    path = f"{stored or facts_path(spark, base_dir)}/table"
    if stored_table_ready(spark, path):
        return read_stored(spark, path, orders.FACT_SCHEMA)
    return orders.order_facts(images(spark, base_dir))


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order images the fact table cannot take, with the reason."""
    return orders.order_rejects(images(spark, base_dir))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines with their arrival time."""
    return orders.order_lines(read_table(spark, base_dir, "binlog_entries")).select(
        "log_pos", "id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "arrival_time")


def merge_order_changes(entries: DataFrame, path: str) -> DataFrame:
    """Merge order changes into the stored state table keyed on id (deletes kept as tombstones).

    The stored rows and the new changes are reduced together and written as
    the table's next version, so applying the same entries again leaves the
    table unchanged.
    """
    spark = entries.sparkSession
    table = VersionedTable(spark, path)
    events = orders.order_change_events(entries)
    prior = table.read()
    if prior is not None:
        events = events.unionByName(prior.select(
            "id", F.col("last_log_pos").alias("log_pos"), "row_index",
            F.when(F.col("deleted"), F.lit("DELETE")).otherwise(F.lit("UPDATE")).alias("op"),
            "order_status", "operate_time", "user_id", "total_amount"))
    merged = table.write_next(orders.merge_order_state(events))
    return merged.where(~F.col("deleted")).select(*orders.STATE_COLUMNS)


def order_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed's order changes into the stored state table; returns current orders."""
    entries = read_table(spark, base_dir, "binlog_entries")
    return merge_order_changes(entries, f"{workspace(spark, base_dir)}/order_state")


def fact_store(spark: SparkSession, path: str) -> KeyedStore:
    """The keyed per-batch store of order facts at ``path``."""
    return KeyedStore(spark, path, ["id"], ["log_pos", "row_index"], orders.FACT_SCHEMA, "create_date")


def entry_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Distinct entries numbered in log_pos order and cut into blocks of ``block_size`` (``batch_id``).

    The numbering is distributed: entries are range-partitioned on log_pos and
    checkpointed, and only one count per partition reaches the driver.
    """
    spark = entries.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = ingest.distinct_entries(entries)
    ordered = distinct.repartitionByRange(n, "log_pos").sortWithinPartitions("log_pos").checkpoint(eager=True)
    counts = sorted(ordered.groupBy(F.spark_partition_id().alias("p")).count().collect(), key=lambda r: r["p"])
    offsets, running = [], 0
    for row in counts:
        offsets += [F.lit(row["p"]), F.lit(running)]
        running += row["count"]
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)
    position = F.create_map(*offsets)[pid] + local if offsets else F.lit(0)
    return ordered.withColumn("batch_id", F.floor(position / F.lit(block_size)).cast("bigint"))


def write_fact_batches(entries: DataFrame, store: KeyedStore, block_size: int = 1000) -> None:
    """Stand-in per-batch writes: order facts of each block of entries, written as its own batch.

    All blocks are written by one job: the block number is the batch folder.
    A block lies in one task, so its folders get one file each, however many tasks write.
    """
    blocks = entry_blocks(entries, block_size).repartition("batch_id")
    typed = orders.typed_orders(orders.order_images(blocks, extra=["batch_id"], dedupe=False))
    per_block = orders.latest_per_key(typed, ["batch_id", "id"], ["log_pos", "row_index"],
                                      ["batch_id"] + orders.FACT_COLUMNS + ["row_index"])
    store.write_batches(per_block, replace_all=True)


def order_table_compaction(spark: SparkSession, base_dir: str, block_size: int = 1000) -> DataFrame:
    """Write per-block fact batches, compact them and return the table a reader sees."""
    store = fact_store(spark, f"{workspace(spark, base_dir)}/order_fact_batches-{block_size}")
    write_fact_batches(read_table(spark, base_dir, "binlog_entries"), store, block_size)
    store.compact()
    return store.read().select(*orders.FACT_COLUMNS)


def order_amount_total(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Ordered amount of ``day`` (one row; 0.00 when none)."""
    return orders.order_amount_total(facts(spark, base_dir), _day(day))


def order_amount_hourly(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Ordered amount of ``day`` by creation hour."""
    return orders.order_amount_hourly(facts(spark, base_dir), _day(day))


def amount_today_vs_yesterday(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Hourly ordered amount of ``day`` and of the day before."""
    return orders.amount_today_vs_yesterday(facts(spark, base_dir), _day(day))


def sales_by_province(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Orders and amount of ``day`` per province."""
    return orders.sales_by_province(facts(spark, base_dir), read_table(spark, base_dir, "base_province"), _day(day))


def realtime_totals(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The three headline figures of ``day``."""
    d = _day(day)
    return serving.realtime_totals(activity_jobs.dau_rows(spark, base_dir, d, d), facts(spark, base_dir), d,
                                   activity_jobs.new_devices(spark, base_dir, d))


def hourly_series_map(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, metric: str = "dau") -> DataFrame:
    """One metric's hourly values of ``day`` and the day before as maps."""
    d = _day(day)
    if metric not in serving.METRICS:
        raise ValueError(f"unknown hourly metric: {metric!r}")
    dau = activity_jobs.dau_rows(spark, base_dir, d - _dt.timedelta(days=1), d) if metric == "dau" else None
    fct = facts(spark, base_dir) if metric == "order_amount" else None
    return serving.hourly_series_map(metric, d, dau, fct)


def hourly_series_maps(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Both hourly metrics' map responses, one row each."""
    return hourly_series_map(spark, base_dir, day, "dau").unionByName(
        hourly_series_map(spark, base_dir, day, "order_amount"))


def dashboard_refresh(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Both hourly comparisons of ``day`` in one result."""
    d = _day(day)
    dau = activity_jobs.dau_rows(spark, base_dir, d - _dt.timedelta(days=1), d)
    return serving.dashboard_refresh(dau, facts(spark, base_dir), d)
