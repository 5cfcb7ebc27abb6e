"""Loading the stored daily active, order and sale tables one day at a time.

A day's load writes that day's partition of each table and leaves all others
alone. Launches are read by their receive time. The change feed is flattened
once into a covered table, so that a load parses only input files that came
since the last one; of the days before, it reads ids and positions, to see
which of an order's or a line's records is the latest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.time import order_date_hour
from emporia.operators import activity, ingest, orders, sales
from emporia.plans.activity import launches
from emporia.session import new_run_dir
from emporia.sources.covered import CoveredTable
from emporia.sources.store import read_stored, write_day, write_table
from emporia.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2024-06-05", "2024-06-07"
RECORD_SCHEMA = ("log_pos bigint, row_index int, topic string, arrival_time timestamp, id string, order_id string, "
                 "image map<string,string>, day date")
# Table -> its day column, the schema it is read with, and the column its amount is summed from.
TABLES = {
    "daily_active_devices": ("log_date", activity.DAU_SCHEMA, None),
    "order_facts": ("create_date", orders.FACT_SCHEMA, "total_amount"),
    "sale_detail": ("dt", sales.SALE_SCHEMA, "sku_price"),
}


def change_records(entries: DataFrame) -> DataFrame:
    """Order and line records of the feed; ``day`` is an order's creation day, and null for lines."""
    def field(name: str):
        return F.try_element_at("image", F.lit(name))
    is_order = F.col("topic") == "order_info"
    return ingest.cdc_records(entries, dedupe=False).select(
        "log_pos", "row_index", "topic", "arrival_time", field("id").alias("id"),
        F.when(is_order, field("id")).otherwise(field("order_id")).alias("order_id"), "image",
        F.when(is_order, order_date_hour(field("create_time"))[0]).alias("day"))


def with_ids_of(rows: DataFrame, some: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` occurs in ``some``; a missing id counts as one of its own."""
    wanted = some.select(F.col(column).alias("_wanted")).distinct()
    return rows.join(wanted, rows[column].eqNullSafe(wanted["_wanted"]), "left_semi")


def facts_of_day(records: DataFrame, day: dt.date) -> DataFrame:
    """Order facts created on ``day``: an order counts on the day that its latest record gives."""
    images = records.where(F.col("topic") == "order_info")
    rivals = with_ids_of(images, images.where(F.col("day") == F.lit(day)), "id")
    facts = orders.latest_per_key(orders.typed_orders(rivals.select("log_pos", "row_index", "arrival_time", "image")),
                                  ["id"], ["log_pos", "row_index"], [*orders.FACT_COLUMNS, "row_index"])
    return facts.where(F.col("create_date") == F.lit(day))


def sales_of_day(records: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """Sale rows of orders created on ``day``, whichever day their lines arrived."""
    images, lines = (records.where(F.col("topic") == topic) for topic in ("order_info", "order_detail"))
    own_lines = with_ids_of(lines, images.where(F.col("day") == F.lit(day)), "order_id")
    rival_lines = with_ids_of(lines, own_lines, "id")
    rival_orders = with_ids_of(images, rival_lines, "order_id")
    kept = ["log_pos", "row_index", "topic", "arrival_time", "image"]
    pairs = sales.pair_orders_and_lines(sales.order_arrivals(rival_orders),
                                        sales.line_arrivals(orders.order_lines_from(rival_lines.select(*kept))))
    return sales.sale_rows(pairs, users).where(F.col("dt") == F.lit(day))


class DailyTables:
    """The three stored tables of the inputs in ``base_dir``, below ``path``."""

    def __init__(self, spark: SparkSession, base_dir: str, path: str):
        self.spark, self.base_dir, self.path = spark, base_dir, path.rstrip("/")
        self.records = CoveredTable(spark, f"{base_dir.rstrip('/')}/binlog_entries.parquet", f"{self.path}/change_records",
                                    change_records, RECORD_SCHEMA, "day")

    def read(self, table: str) -> DataFrame:
        """All stored days of one of ``TABLES``."""
        return read_stored(self.spark, f"{self.path}/{table}", TABLES[table][1])

    def build_before(self, day: dt.date) -> None:
        """Write all days before ``day`` in one go, and no other."""
        self.records.refresh()
        records, users = self.records.read(), read_table(self.spark, self.base_dir, "user_info")
        images = records.where(F.col("topic") == "order_info")
        pairs = sales.pair_orders_and_lines(sales.order_arrivals(images), sales.line_arrivals(orders.order_lines_from(records)))
        tables = {
            "daily_active_devices": activity.first_launch_per_device(
                launches(self.spark, self.base_dir, until=day - dt.timedelta(days=1))),
            "order_facts": orders.latest_per_key(
                orders.typed_orders(images.select("log_pos", "row_index", "arrival_time", "image")), ["id"],
                ["log_pos", "row_index"], [*orders.FACT_COLUMNS, "row_index"]),
            "sale_detail": sales.sale_rows(pairs, users),
        }
        for name, rows in tables.items():
            column = TABLES[name][0]
            write_table(rows.where(F.col(column) < F.lit(day)), f"{self.path}/{name}", column)

    def load_day(self, day: dt.date) -> None:
        """Write ``day`` in all three tables; loading it again replaces it."""
        self.records.refresh()
        records, users = self.records.read(), read_table(self.spark, self.base_dir, "user_info")
        tables = {
            "daily_active_devices": activity.first_launch_per_device(launches(self.spark, self.base_dir, day, day)),
            "order_facts": facts_of_day(records, day),
            "sale_detail": sales_of_day(records, users, day),
        }
        for name, rows in tables.items():
            write_day(rows, f"{self.path}/{name}", TABLES[name][0], day)

    def report(self) -> DataFrame:
        """Rows and amount of every stored day of each table."""
        parts = []
        for name, (column, _, amount) in TABLES.items():
            total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
            parts.append(self.read(name).groupBy(F.col(column).alias("day")).agg(
                F.count(F.lit(1)).alias("row_count"), total.cast("decimal(20,2)").alias("amount"))
                .select(F.lit(name).alias("table_name"), "day", "row_count", "amount"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_table_load(spark: SparkSession, base_dir: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Build all days before ``first``, load each day from ``first`` to ``last`` by itself, and report the stored days."""
    day, end = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (first, last))
    tables = DailyTables(spark, base_dir, new_run_dir(spark, base_dir, "daily_tables"))
    tables.build_before(day)
    while day <= end:
        tables.load_day(day)
        day += dt.timedelta(days=1)
    return tables.report()
