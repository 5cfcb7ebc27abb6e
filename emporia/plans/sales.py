"""Sale-detail jobs: pairing, the wide sale table and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import orders, sales
from emporia.session import workspace
from emporia.sources.store import read_stored, write_table
from emporia.sources.tables import covered_input, read_table, stored_table_ready


def order_and_line_arrivals(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the pairing, from one flattening of the change feed (its exchange is reused)."""
    from emporia.operators import ingest
    records = ingest.cdc_records(read_table(spark, base_dir, "binlog_entries"))
    return (sales.order_arrivals(orders.order_images_from(records)),
            sales.line_arrivals(orders.order_lines_from(records)))


def pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines paired within 30 minutes of arrival."""
    o, line = order_and_line_arrivals(spark, base_dir)
    return sales.pair_orders_and_lines(o, line)


def order_detail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order/line pairs with their log positions and arrival times."""
    return sales.order_detail_pairs(pairs(spark, base_dir))


def order_detail_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines matched on order id with no time bound, with each row's outcome."""
    o, line = order_and_line_arrivals(spark, base_dir)
    return sales.order_detail_full_join(o, line)


def unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that no order meets within the bound, with the nearest gap."""
    o, line = order_and_line_arrivals(spark, base_dir)
    return sales.unmatched_order_lines(o, line)


def sale_table_path(spark: SparkSession, base_dir: str) -> str:
    """Where the wide sale table of these inputs is stored."""
    return f"{workspace(spark, base_dir)}/sale_detail-{covered_input(spark, base_dir, 'binlog_entries', 'user_info')}"


def build_sale_detail(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the wide sale table partitioned by dt, and the count of pairs dropped for unknown users.

    Returns the table as written.
    """
    p = pairs(spark, base_dir).persist()
    users = read_table(spark, base_dir, "user_info")
    write_table(sales.sale_rows(p, users), f"{path}/table", "dt")
    write_table(sales.dropped_for_unknown_users(p, users), f"{path}/dropped_for_unknown_users")
    p.unpersist()
    return read_stored(spark, f"{path}/table", sales.SALE_SCHEMA).select(*sales.SALE_COLUMNS)


def sale_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the wide sale table; returns it as written."""
    return build_sale_detail(spark, base_dir, sale_table_path(spark, base_dir))


def sale_rows(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Sale rows (with the line's sku_num): the stored table when it exists, else derived."""
    path = f"{stored or sale_table_path(spark, base_dir)}/table"
    if stored_table_ready(spark, path):
        return read_stored(spark, path, sales.SALE_SCHEMA)
    return sales.sale_rows(pairs(spark, base_dir), read_table(spark, base_dir, "user_info"))


def stored_sale_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows from the stored table, which is built first if these inputs have none.

    For jobs that read sales several times: deriving them pairs the whole change feed anew on each read.
    """
    path = sale_table_path(spark, base_dir)
    if not stored_table_ready(spark, f"{path}/table"):
        build_sale_detail(spark, base_dir, path)
    return sale_rows(spark, base_dir, path)


def distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers among the paired orders."""
    return sales.distinct_buyers(pairs(spark, base_dir))


def lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User records of the paired orders' buyers only."""
    return sales.lookup_users(read_table(spark, base_dir, "user_info"), distinct_buyers(spark, base_dir))


def user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table narrowed to the five text fields sale rows need."""
    return sales.user_dimension(read_table(spark, base_dir, "user_info"))


def jdbc_user_dimension(spark: SparkSession, url: str, table: str = "user_info",
                        properties: dict[str, str] | None = None, num_partitions: int = 8,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """The user dimension read from the shop database over JDBC, split on ``id`` when bounds are given."""
    from emporia.sources.jdbc import jdbc_dimension_scan
    return sales.user_dimension(jdbc_dimension_scan(spark, url, table, properties, "id", num_partitions, bounds))


def user_sku_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, buyer and product: quantity, orders and amount."""
    return sales.user_sku_daily_summary(sale_rows(spark, base_dir),
                                        read_table(spark, base_dir, "sku_info"))


def approx_daily_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per sale day."""
    return sales.approx_daily_buyers(sale_rows(spark, base_dir))
