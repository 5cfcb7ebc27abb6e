"""Daily active device jobs and the serving queries over the stored table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DAY
from emporia.operators import activity, ingest
from emporia.session import workspace
from emporia.sources.store import read_stored, write_table
from emporia.sources.tables import covered_input, read_table, stored_table_ready

DEFAULT_CUT = "2024-06-07T12:00:00+00:00"


def _day(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def _utc(d: _dt.date) -> _dt.datetime:
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def launches(spark: SparkSession, base_dir: str, since: _dt.date | None = None,
             until: _dt.date | None = None) -> DataFrame:
    """Typed launches received on days ``since`` to ``until`` (inclusive, either open).

    The day bounds become a ``received_at`` range that Parquet row-group
    statistics can skip on.
    """
    posts = read_table(spark, base_dir, "log_posts")
    if since is not None:
        posts = posts.where(F.col("received_at") >= F.lit(_utc(since)))
    if until is not None:
        posts = posts.where(F.col("received_at") < F.lit(_utc(until + _dt.timedelta(days=1))))
    return ingest.launch_logs(posts)


def dau_table_path(spark: SparkSession, base_dir: str) -> str:
    """Where the daily active device table of these inputs is stored."""
    return f"{workspace(spark, base_dir)}/daily_active_devices-{covered_input(spark, base_dir, 'log_posts')}"


def first_seen_path(dau_path: str) -> str:
    """Where the first-seen-day table beside a daily active table is stored."""
    return f"{dau_path.rstrip('/')}_first_seen"


def build_daily_active_devices(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the daily active device table partitioned by log_date; returns it as written.

    Also writes each device's first day (partitioned by that day), so new
    devices of a day are one partition read instead of a history scan.
    """
    table = activity.first_launch_per_device(launches(spark, base_dir))
    write_table(table, path, "log_date")
    stored = read_stored(spark, path, activity.DAU_SCHEMA)
    write_table(activity.first_seen(stored), first_seen_path(path), "first_day")
    return stored.select(*activity.DAU_COLUMNS)


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the daily active device table; returns it as written."""
    return build_daily_active_devices(spark, base_dir, dau_table_path(spark, base_dir))


def dau_rows(spark: SparkSession, base_dir: str, since: _dt.date | None = None, until: _dt.date | None = None,
             stored: str | None = None) -> DataFrame:
    """Daily active device rows of the given days: from the stored table when it exists."""
    path = stored or dau_table_path(spark, base_dir)
    if stored_table_ready(spark, path):
        rows = read_stored(spark, path, activity.DAU_SCHEMA)
        if since is not None:
            rows = rows.where(F.col("log_date") >= F.lit(since))
        if until is not None:
            rows = rows.where(F.col("log_date") <= F.lit(until))
        return rows
    return activity.first_launch_per_device(launches(spark, base_dir, since, until))


def unseen_devices(spark: SparkSession, base_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """First launches after ``cut`` of devices not yet counted that day."""
    instant = activity.as_utc_instant(cut)
    return activity.unseen_devices(launches(spark, base_dir, since=instant.date()), instant) \
        .select(*activity.DAU_COLUMNS)


def dau_total(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Daily active devices of ``day`` (one row; 0 when none)."""
    d = _day(day)
    return activity.dau_total(dau_rows(spark, base_dir, d, d), d)


def dau_hourly(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Daily active devices of ``day`` by hour of first launch."""
    d = _day(day)
    return activity.dau_hourly(dau_rows(spark, base_dir, d, d), d)


def dau_hourly_filled(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Daily active devices of ``day`` for all 24 hours, zeros included."""
    d = _day(day)
    return activity.dau_hourly_filled(dau_rows(spark, base_dir, d, d), d)


def dau_today_vs_yesterday(spark: SparkSession, base_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Hourly daily active devices of ``day`` and of the day before."""
    d = _day(day)
    return activity.dau_today_vs_yesterday(dau_rows(spark, base_dir, d - _dt.timedelta(days=1), d), d)


def new_devices(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, stored: str | None = None) -> DataFrame:
    """New devices of a day: from the stored first-seen table when it exists, else from the history."""
    d = _day(day)
    firsts = first_seen_path(stored or dau_table_path(spark, base_dir))
    if stored_table_ready(spark, firsts):
        return activity.new_devices_from_first_seen(read_stored(spark, firsts, activity.FIRST_SEEN_SCHEMA), d)
    return activity.new_devices(dau_rows(spark, base_dir, None, d), d)


def dau_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily active devices of every day."""
    return activity.dau_approx(launches(spark, base_dir))


def first_seen_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first day with a launch: the stored first-seen table when it exists."""
    path = first_seen_path(dau_table_path(spark, base_dir))
    if stored_table_ready(spark, path):
        return read_stored(spark, path, activity.FIRST_SEEN_SCHEMA)
    return activity.first_seen(dau_rows(spark, base_dir))
