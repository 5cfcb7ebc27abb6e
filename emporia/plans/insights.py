"""Jobs that follow devices, accounts, products and orders across app logs and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import ingest, insights
from emporia.operators.orders import order_lines
from emporia.plans.activity import dau_rows, launches
from emporia.plans.orders import images
from emporia.plans.sales import sale_rows
from emporia.sources.tables import read_table


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.event_logs(read_table(spark, base_dir, "log_posts"))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new devices come back on each later day."""
    return insights.device_retention(dau_rows(spark, base_dir))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's accounts from launch through click and cart to order."""
    return insights.purchase_funnel(launches(spark, base_dir), _actions(spark, base_dir), images(spark, base_dir))


def order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the channel and device of its buyer's last launch before it."""
    return insights.order_attribution(images(spark, base_dir), launches(spark, base_dir))


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's statuses with the time each one held."""
    return insights.order_status_history(read_table(spark, base_dir, "binlog_entries"))


def product_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's day in the app and in the shop."""
    return insights.product_day_summary(_actions(spark, base_dir), sale_rows(spark, base_dir),
                                        read_table(spark, base_dir, "sku_info"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products are ordered together, and how much more often than by chance."""
    return insights.bought_together(order_lines(read_table(spark, base_dir, "binlog_entries")))
