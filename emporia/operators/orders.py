"""Order facts from the change feed: typed, masked orders and the figures served from them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.masking import mask_name, mask_phone
from emporia.functions.parsing import after_map, plain_decimal
from emporia.functions.time import order_date_hour, report_dates
from emporia.operators import ingest

AMOUNT = "decimal(20,2)"

# Text fields of an order image, in the order of the fact table.
ORDER_TEXT_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                     "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                     "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
                     "trade_body"]
FACT_COLUMNS = ORDER_TEXT_FIELDS + ["create_date", "create_hour", "log_pos"]
FACT_SCHEMA = ", ".join(f"{name} {'decimal(18,2)' if name == 'total_amount' else 'string'}" for name in ORDER_TEXT_FIELDS) \
    + ", create_date date, create_hour string, log_pos bigint, row_index int"
REJECT_SCHEMA = "log_pos bigint, row_index int, id string, create_time string, reason string"
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
MIN_CREATE_TIME_LENGTH = 13


def _field(name: str):
    """A named value of a row image; null when the name is absent."""
    return F.try_element_at(F.col("image"), F.lit(name))


def _as_date(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def order_images(entries: DataFrame, extra: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Inserted order rows of kept entries: log_pos, row_index, arrival_time and the image map.

    ``extra`` entry columns are carried along.
    """
    return order_images_from(ingest.cdc_records(entries, extra, dedupe), extra)


def order_images_from(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Order images out of flattened change-feed records (see ``ingest.cdc_records``)."""
    return records.where(F.col("topic") == "order_info").select(
        "log_pos", "row_index", "arrival_time", "image", *(extra or []))


def _accepted(image_col="image"):
    ct = F.try_element_at(F.col(image_col), F.lit("create_time"))
    return F.coalesce(F.length(ct) >= MIN_CREATE_TIME_LENGTH, F.lit(False))


def order_rejects(images: DataFrame) -> DataFrame:
    """Order images the fact table cannot take, with the reason."""
    return (images.where(~_accepted())
            .select("log_pos", "row_index",
                    F.try_element_at("image", F.lit("id")).alias("id"),
                    F.try_element_at("image", F.lit("create_time")).alias("create_time"),
                    F.lit("bad_create_time").alias("reason")))


def typed_orders(images: DataFrame) -> DataFrame:
    """Accepted images as fact rows (masked and typed), one per image, with its row_index."""
    day, hour = order_date_hour(_field("create_time"))
    cols = []
    for name in ORDER_TEXT_FIELDS:
        if name == "consignee":
            cols.append(mask_name(_field(name)).alias(name))
        elif name == "consignee_tel":
            cols.append(mask_phone(_field(name)).alias(name))
        elif name == "total_amount":
            cols.append(plain_decimal(_field(name)).alias(name))
        else:
            cols.append(_field(name).alias(name))
    carried = [c for c in images.columns if c not in ("log_pos", "row_index", "arrival_time", "image")]
    return images.where(_accepted()).select(*cols, day.alias("create_date"), hour.alias("create_hour"),
                                            "log_pos", "row_index", *carried)


def latest_per_key(rows: DataFrame, key: list[str], order: list[str], columns: list[str],
                   smallest: bool = False) -> DataFrame:
    """One row per key: the row with the largest (or ``smallest``) ``order`` columns.

    A ``max``/``min`` of a struct aggregates partially before the shuffle, so
    a key with a huge share of rows is reduced on the map side.
    """
    rest = [c for c in columns if c not in key and c not in order]
    pick = F.min if smallest else F.max
    best = pick(F.struct(*order, *rest)).alias("best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"best.{c}").alias(c) for c in order + rest]) \
        .select(*columns)


def order_facts(images: DataFrame) -> DataFrame:
    """One fact row per order id, from its accepted image with the largest log_pos."""
    return latest_per_key(typed_orders(images), ["id"], ["log_pos", "row_index"],
                          FACT_COLUMNS + ["row_index"]).select(*FACT_COLUMNS)


def order_lines(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed order lines of kept entries, keeping each line's arrival time."""
    return order_lines_from(ingest.cdc_records(entries, dedupe=dedupe))


def order_lines_from(records: DataFrame) -> DataFrame:
    """Typed order lines out of flattened change-feed records."""
    return records.where(F.col("topic") == "order_detail").select(
        "log_pos", "row_index", _field("id").alias("id"), _field("order_id").alias("order_id"),
        _field("sku_id").alias("sku_id"), _field("sku_name").alias("sku_name"), _field("img_url").alias("img_url"),
        plain_decimal(_field("order_price")).alias("order_price"), _field("sku_num").alias("sku_num"),
        "arrival_time")


def order_change_events(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Inserts, updates and deletes of orders as typed events; ``extra`` entry columns are carried along."""
    kept = entries.where(ingest.kept_entry(("order_info",), ("INSERT", "UPDATE", "DELETE")))
    rows = ingest.flatten_rows(ingest.distinct_entries(kept))
    image = F.when(F.col("event_type") == "DELETE", after_map(F.col("row.before"))) \
        .otherwise(after_map(F.col("row.after")))
    events = rows.select("log_pos", F.col("row_index").cast("int").alias("row_index"),
                         F.col("event_type").alias("op"), image.alias("image"), *(extra or []))
    return events.select(F.try_element_at("image", F.lit("id")).alias("id"), "log_pos", "row_index", "op",
                         F.try_element_at("image", F.lit("order_status")).alias("order_status"),
                         F.try_element_at("image", F.lit("operate_time")).alias("operate_time"),
                         F.try_element_at("image", F.lit("user_id")).alias("user_id"),
                         plain_decimal(F.try_element_at("image", F.lit("total_amount"))).alias("total_amount"), *(extra or [])
                         ).where(F.col("id").isNotNull())


STATE_COLUMNS = ["id", "order_status", "operate_time", "user_id", "total_amount", "last_log_pos"]


def merge_order_state(events: DataFrame) -> DataFrame:
    """Last change per id, deletes kept as tombstones (``deleted``), so re-applying is harmless."""
    last = latest_per_key(events, ["id"], ["log_pos", "row_index"],
                          ["id", "log_pos", "row_index", "op", "order_status", "operate_time", "user_id",
                           "total_amount"])
    return last.select("id", "order_status", "operate_time", "user_id", "total_amount",
                       F.col("log_pos").alias("last_log_pos"), "row_index",
                       (F.col("op") == "DELETE").alias("deleted"))


def order_current_state(events: DataFrame) -> DataFrame:
    """Each order's state after applying all changes in log order; deleted orders are absent."""
    return merge_order_state(events).where(~F.col("deleted")).select(*STATE_COLUMNS)


def order_amount_total(facts: DataFrame, day) -> DataFrame:
    """Total ordered amount of one day; one row, 0.00 when there are no orders."""
    d = _as_date(day)
    return (facts.where(F.col("create_date") == F.lit(d))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"))
            .select(F.lit(d).alias("create_date"), "order_amount"))


def order_amount_hourly(facts: DataFrame, day) -> DataFrame:
    """Ordered amount of one day by creation hour; hours without orders are absent."""
    d = _as_date(day)
    return (facts.where(F.col("create_date") == F.lit(d)).groupBy("create_hour")
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("amount")))


def amount_today_vs_yesterday(facts: DataFrame, day) -> DataFrame:
    """24 rows: ordered amount per hour on the day and on the day before, from one two-day scan."""
    from emporia.operators.activity import fill_hours
    d, y = report_dates(day)
    per_hour = (facts.where(F.col("create_date").isin(d, y)).groupBy("create_hour").agg(
        F.sum(F.when(F.col("create_date") == F.lit(d), F.col("total_amount"))).alias("today"),
        F.sum(F.when(F.col("create_date") == F.lit(y), F.col("total_amount"))).alias("yesterday")))
    zero = F.lit(0).cast(AMOUNT)
    return fill_hours(per_hour, "create_hour", {
        "today": F.coalesce(F.col("today").cast(AMOUNT), zero),
        "yesterday": F.coalesce(F.col("yesterday").cast(AMOUNT), zero)}) \
        .withColumnRenamed("create_hour", "hour").orderBy("hour")


def sales_by_province(facts: DataFrame, provinces: DataFrame, day) -> DataFrame:
    """Orders and amount of one day per province id text, with the province name."""
    d = _as_date(day)
    per = (facts.where(F.col("create_date") == F.lit(d)).groupBy("province_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("amount")))
    names = provinces.select(F.col("id").cast("string").alias("pid"), F.col("name").alias("province_name"))
    return per.join(names, per["province_id"] == names["pid"], "left") \
        .select("province_id", "province_name", "orders", "amount")
