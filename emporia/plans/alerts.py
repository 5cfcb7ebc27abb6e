"""Coupon-abuse jobs: window profiles, alert windows and the keyed alert store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.time import utc_date

from emporia.operators import alerts, ingest
from emporia.session import new_run_dir, workspace
from emporia.sources.store import KeyedStore, write_table
from emporia.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.event_logs(read_table(spark, base_dir, "log_posts"), only=["mid", "uid", "event_id", "item_id"])


def _events_parsed_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events from files of their own, for jobs that read them several times: parsing costs far more than reading."""
    events, path = _events(spark, base_dir).drop("log_date", "log_hour"), new_run_dir(spark, base_dir, "alert_events")
    write_table(events, path)
    return spark.read.schema(events.schema).parquet(path)


def device_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device's activity in every 5-minute window sliding by 6 seconds."""
    return alerts.device_activity_profile(_events(spark, base_dir))


def coupon_alert_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alerting window with its accounts, items and ordered events."""
    return alerts.coupon_alert_windows(_events_parsed_once(spark, base_dir))


def alert_store(spark: SparkSession, path: str) -> KeyedStore:
    """Alerts keyed on alert_id; the latest window end wins, stored by alert day."""
    return KeyedStore(spark, path, ["alert_id"], ["ts"], alerts.ALERT_SCHEMA, "alert_date")


def store_alerts(windows: DataFrame, store: KeyedStore, batch_id: int, replace_all: bool = False) -> None:
    """Throttle alert windows and write them to the store as one batch."""
    throttled = alerts.throttle_alerts(windows).withColumn("alert_date", utc_date(F.col("ts")))
    store.write_batch(throttled, batch_id, replace_all)


def coupon_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throttled alerts written to the keyed store and read back, one per device and minute."""
    store = alert_store(spark, f"{workspace(spark, base_dir)}/coupon_alerts")
    windows = alerts.coupon_alert_windows(_events_parsed_once(spark, base_dir), last_of_minute=True)
    store_alerts(windows, store, 0, replace_all=True)
    return store.read().select(*alerts.ALERT_COLUMNS)


def coupon_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and accounts that coupon-abuse alerts link, grouped into rings that can be blocked as a whole."""
    return alerts.coupon_rings(alerts.alert_links(_events_parsed_once(spark, base_dir)))
