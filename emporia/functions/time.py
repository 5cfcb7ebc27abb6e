"""Day, hour and age arithmetic.

Days and hours are computed from epoch milliseconds by integer arithmetic, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def utc_date(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(millis / F.lit(_MS_PER_DAY)).cast("int"))


def utc_hour(millis: Column) -> Column:
    """Two-digit UTC hour, '00' to '23', of an epoch-millisecond value."""
    hour = F.pmod(F.floor(millis / F.lit(_MS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def order_date_hour(create_time: Column) -> tuple[Column, Column]:
    """Day and hour cut out of a ``yyyy-MM-dd HH:mm:ss`` text, with no zone conversion.

    The day is null unless characters 1-10 form a valid date; the hour is
    characters 12-13 as they are.
    """
    day_text = F.substring(create_time, 1, 10)
    day = F.when(day_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day_text.try_cast("date"))
    return day, F.substring(create_time, 12, 2)


def user_age(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of`` (days // 365, rounded down)."""
    return F.floor(F.datediff(as_of, birthday) / F.lit(365)).cast("int")


def report_dates(day: str | _dt.date | None = None) -> tuple[_dt.date, _dt.date]:
    """The report day (today, UTC, when not given) and the day before."""
    if day is None:
        today = _dt.datetime.now(_dt.timezone.utc).date()
    elif isinstance(day, _dt.date):
        today = day
    else:
        today = _dt.date.fromisoformat(str(day))
    return today, today - _dt.timedelta(days=1)


def alert_minute_key(mid: Column, ts_millis: Column) -> Column:
    """Alert id: the device, '_', and the epoch minute of the alert time."""
    return F.concat(mid, F.lit("_"), F.floor(ts_millis / F.lit(60_000)).cast("string"))
