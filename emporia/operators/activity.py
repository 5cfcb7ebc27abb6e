"""Daily active devices: first launch per device and day, and the figures served from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.time import report_dates, utc_date

DAU_COLUMNS = ["log_date", "mid", "uid", "app_id", "area", "os", "channel", "log_type", "version",
               "ts", "log_hour", "post_id"]
DAU_SCHEMA = ("log_date date, mid string, uid string, app_id string, area string, os string, channel string, "
              "log_type string, version string, ts bigint, log_hour string, post_id bigint")
FIRST_SEEN_SCHEMA = "mid string, first_day date"
HOURS = [f"{h:02d}" for h in range(24)]


def _as_date(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def as_utc_instant(value) -> _dt.datetime:
    """A timestamp argument as an aware UTC datetime; naive values and text are read as UTC."""
    if isinstance(value, _dt.datetime):
        moment = value
    else:
        moment = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def first_launch_per_device(launches: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the launch with the smallest ts, ties to the smallest post_id.

    ``min(struct)`` aggregates partially before the shuffle, so a device with
    a huge share of launches is reduced on the map side.
    """
    rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid", "ts", "post_id")]
    best = F.min(F.struct("ts", "post_id", *rest)).alias("best")
    return (launches.where(F.col("mid").isNotNull())
            .groupBy("log_date", "mid").agg(best)
            .select("log_date", "mid", *[F.col(f"best.{c}").alias(c) for c in DAU_COLUMNS[2:]]))


def unseen_devices(launches: DataFrame, cut: _dt.datetime | str) -> DataFrame:
    """First launches at or after ``cut`` of (day, device) pairs with no launch before it.

    Launches before the cut can only share a day with later ones on the day of
    the cut, so the seen side is limited to that day before the anti join.
    """
    cut_ms = int(as_utc_instant(cut).timestamp() * 1000)
    after = launches.where(F.col("ts") >= F.lit(cut_ms))
    seen = (launches.where((F.col("ts") < F.lit(cut_ms)) & (F.col("log_date") >= utc_date(F.lit(cut_ms)))
                           & F.col("mid").isNotNull())
            .select("log_date", "mid").distinct())
    return first_launch_per_device(after).join(seen, ["log_date", "mid"], "left_anti")


def dau_total(dau: DataFrame, day) -> DataFrame:
    """Daily active devices of one day; one row, 0 when the day has none."""
    d = _as_date(day)
    return dau.where(F.col("log_date") == F.lit(d)).agg(F.count(F.lit(1)).alias("dau")) \
        .select(F.lit(d).alias("log_date"), "dau")


def dau_hourly(dau: DataFrame, day) -> DataFrame:
    """Daily active devices of one day by hour of first launch; empty hours are absent."""
    d = _as_date(day)
    return (dau.where(F.col("log_date") == F.lit(d)).groupBy("log_hour")
            .agg(F.count(F.lit(1)).alias("dau")))


def hours_frame(spark) -> DataFrame:
    """The 24 two-digit hours '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def fill_hours(series: DataFrame, hour_col: str, value_cols: dict[str, Column]) -> DataFrame:
    """Expand a sparse hourly series to all 24 hours; ``value_cols`` give the zero-filled outputs.

    The series has at most 24 rows, so it is broadcast against the hours.
    """
    hours = hours_frame(series.sparkSession)
    joined = hours.join(F.broadcast(series), hours["hour"] == series[hour_col], "left")
    return joined.select(hours["hour"].alias(hour_col), *[c.alias(n) for n, c in value_cols.items()])


def dau_hourly_filled(dau: DataFrame, day) -> DataFrame:
    """24 rows: hourly daily active devices with zeros."""
    return fill_hours(dau_hourly(dau, day), "log_hour",
                      {"dau": F.coalesce(F.col("dau"), F.lit(0)).cast("bigint")}).orderBy("log_hour")


def dau_today_vs_yesterday(dau: DataFrame, day) -> DataFrame:
    """24 rows: first launches per hour on the day and on the day before, from one two-day scan."""
    d, y = report_dates(day)
    two_days = dau.where(F.col("log_date").isin(d, y))
    per_hour = two_days.groupBy("log_hour").agg(
        F.count_if(F.col("log_date") == F.lit(d)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(y)).alias("yesterday"))
    return fill_hours(per_hour, "log_hour", {
        "today": F.coalesce(F.col("today"), F.lit(0)).cast("bigint"),
        "yesterday": F.coalesce(F.col("yesterday"), F.lit(0)).cast("bigint")}).orderBy("log_hour")


def new_devices(dau: DataFrame, day) -> DataFrame:
    """Devices whose first day, over all history up to ``day``, is ``day``; one row."""
    d = _as_date(day)
    firsts = (dau.where(F.col("log_date") <= F.lit(d)).where(F.col("mid").isNotNull())
              .groupBy("mid").agg(F.min("log_date").alias("first_day")))
    return firsts.agg(F.count_if(F.col("first_day") == F.lit(d)).alias("new_mid")) \
        .select(F.lit(d).alias("log_date"), "new_mid")


def first_seen(dau: DataFrame) -> DataFrame:
    """Each device's first day over the given history: one row per device."""
    return (dau.where(F.col("mid").isNotNull()).groupBy("mid")
            .agg(F.min("log_date").alias("first_day")))


def new_devices_from_first_seen(firsts: DataFrame, day) -> DataFrame:
    """Devices whose first day is ``day``, from a first-seen table; one row."""
    d = _as_date(day)
    return firsts.where(F.col("first_day") == F.lit(d)).agg(F.count(F.lit(1)).alias("new_mid")) \
        .select(F.lit(d).alias("log_date"), "new_mid")


def dau_approx(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day (HyperLogLog++), for very large launch volumes."""
    return (launches.where(F.col("mid").isNotNull()).groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("approx_dau")))
