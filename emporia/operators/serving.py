"""Dashboard responses that combine the daily active and order tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators import activity, orders

AMOUNT = "decimal(20,2)"
METRICS = ("dau", "order_amount")

# Ids and display names of the three headline figures: daily active devices,
# new devices and order amount.
TOTAL_NAMES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]


def realtime_totals(dau: DataFrame, facts: DataFrame, day, new: DataFrame | None = None) -> DataFrame:
    """Three rows (id, name, value): daily active devices, new devices and order amount.

    ``new`` is the day's new-device count when already known (for example from
    a first-seen table); otherwise it is derived from ``dau``, which must then
    hold the history up to the day.
    """
    names = dict(TOTAL_NAMES)
    new = new if new is not None else activity.new_devices(dau, day)
    parts = [
        activity.dau_total(dau, day).select(F.lit("dau").alias("id"), F.col("dau").cast(AMOUNT).alias("value")),
        new.select(F.lit("new_mid").alias("id"), F.col("new_mid").cast(AMOUNT).alias("value")),
        orders.order_amount_total(facts, day).select(F.lit("order_amount").alias("id"),
                                                     F.col("order_amount").cast(AMOUNT).alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("id", F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("id")].alias("name"),
                      "value")


def _hourly(metric: str, dau: DataFrame | None, facts: DataFrame | None, day) -> DataFrame:
    if metric == "dau":
        return activity.dau_hourly(dau, day).select(F.col("log_hour").alias("hour"), F.col("dau").cast(AMOUNT).alias("v"))
    if metric == "order_amount":
        return orders.order_amount_hourly(facts, day).select(F.col("create_hour").alias("hour"),
                                                             F.col("amount").cast(AMOUNT).alias("v"))
    raise ValueError(f"unknown hourly metric: {metric!r}")


def hourly_series_map(metric: str, day, dau: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """One row: the metric's hourly values of the day and the day before as maps hour → value."""
    if metric not in METRICS:
        raise ValueError(f"unknown hourly metric: {metric!r}")
    d = activity._as_date(day)
    y = d - _dt.timedelta(days=1)
    today = _hourly(metric, dau, facts, d).withColumn("which", F.lit("today"))
    before = _hourly(metric, dau, facts, y).withColumn("which", F.lit("yesterday"))
    both = today.unionByName(before)

    def as_map(which):
        entries = F.collect_list(F.when(F.col("which") == which, F.struct("hour", "v")))
        return F.map_from_entries(F.array_sort(entries)).cast(f"map<string,{AMOUNT}>")

    return both.agg(as_map("today").alias("today"), as_map("yesterday").alias("yesterday")) \
        .select(F.lit(metric).alias("metric"), "today", "yesterday")


def dashboard_refresh(dau: DataFrame, facts: DataFrame, day) -> DataFrame:
    """48 rows: hourly today/yesterday for daily active devices and for order amount."""
    dau_rows = activity.dau_today_vs_yesterday(dau, day).select(
        F.lit("dau").alias("metric"), F.col("log_hour").alias("hour"),
        F.col("today").cast(AMOUNT).alias("today"), F.col("yesterday").cast(AMOUNT).alias("yesterday"))
    amount_rows = orders.amount_today_vs_yesterday(facts, day).select(
        F.lit("order_amount").alias("metric"), "hour", "today", "yesterday")
    return dau_rows.unionByName(amount_rows)
