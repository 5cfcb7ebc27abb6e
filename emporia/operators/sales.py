"""Wide sale rows: orders joined to their lines within 30 minutes of arrival, then to buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.parsing import whole_number
from emporia.functions.time import order_date_hour, user_age
from emporia.operators.orders import latest_per_key

AMOUNT = "decimal(20,2)"
PAIR_BOUND_SECONDS = 1800
SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name",
                "sku_price", "user_gender", "user_age", "user_level", "dt"]
SALE_ORDER = ["line_log_pos", "order_log_pos", "line_row_index", "order_row_index"]
SALE_SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
               "sku_id string, sku_name string, sku_price decimal(18,2), user_gender string, user_age int, "
               "user_level string, dt date, sku_num string, line_log_pos bigint, order_log_pos bigint, "
               "line_row_index int, order_row_index int")
USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]


def _field(name: str):
    return F.try_element_at(F.col("image"), F.lit(name))


def order_arrivals(images: DataFrame) -> DataFrame:
    """Order images (before quarantine) with the fields the sale rows need."""
    return images.select(_field("id").alias("order_id"), F.col("log_pos").alias("order_log_pos"),
                         F.col("row_index").alias("order_row_index"), F.col("arrival_time").alias("order_arrival"),
                         _field("order_status").alias("order_status"), _field("create_time").alias("create_time"),
                         _field("user_id").alias("user_id"))


def line_arrivals(lines: DataFrame) -> DataFrame:
    """Typed order lines renamed for pairing."""
    return lines.select(F.col("id").alias("line_id"), F.col("order_id").alias("line_order_id"),
                        F.col("log_pos").alias("line_log_pos"), F.col("row_index").alias("line_row_index"),
                        F.col("arrival_time").alias("line_arrival"), "sku_id", "sku_name",
                        F.col("order_price").alias("sku_price"), "sku_num")


def pair_orders_and_lines(orders: DataFrame, lines: DataFrame, bound_seconds: int = PAIR_BOUND_SECONDS) -> DataFrame:
    """Interval join: an order and a line of it whose arrivals differ by at most ``bound_seconds``.

    The equality on order id drives a shuffle (or broadcast) join; the time
    bound is a range condition on the matched rows. Either side may arrive
    first; a line sent twice pairs twice.
    """
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = ((orders["order_id"] == lines["line_order_id"])
            & (lines["line_arrival"] >= orders["order_arrival"] - bound)
            & (lines["line_arrival"] <= orders["order_arrival"] + bound))
    return orders.join(lines, cond, "inner")


def order_detail_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("order_id", "order_log_pos", "line_id", "line_log_pos", "order_arrival", "line_arrival")


def order_detail_full_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines matched on order id with no time bound, with the outcome of each row."""
    joined = orders.join(lines, orders["order_id"] == lines["line_order_id"], "full_outer")
    status = (F.when(F.col("order_log_pos").isNotNull() & F.col("line_log_pos").isNotNull(), "matched")
              .when(F.col("line_log_pos").isNull(), "order_only").otherwise("line_only"))
    return joined.select(F.when(F.col("order_log_pos").isNotNull(), F.col("order_id"))
                         .otherwise(F.col("line_order_id")).alias("order_id"),
                         "order_log_pos", "line_id", "line_log_pos", status.alias("status"))


def unmatched_order_lines(orders: DataFrame, lines: DataFrame, bound_seconds: int = PAIR_BOUND_SECONDS) -> DataFrame:
    """Lines no order image meets within the bound, with the nearest gap in whole seconds."""
    arrivals = orders.select("order_id", "order_arrival")
    joined = lines.join(arrivals, lines["line_order_id"] == arrivals["order_id"], "left")
    gap = F.abs(F.unix_micros("line_arrival") - F.unix_micros("order_arrival"))
    per_line = joined.groupBy("line_log_pos", "line_row_index", "line_id", "line_order_id") \
        .agg(F.min(gap).alias("gap_us"))
    unmatched = per_line.where(F.col("gap_us").isNull() | (F.col("gap_us") > F.lit(bound_seconds * 1_000_000)))
    return unmatched.select("line_log_pos", "line_id", F.col("line_order_id").alias("order_id"),
                            F.floor(F.col("gap_us") / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
                            F.when(F.col("gap_us").isNull(), "no_order").otherwise("out_of_bound").alias("reason"))


def user_dimension(users: DataFrame) -> DataFrame:
    """The five text fields of users the sale rows need; birthday as yyyy-MM-dd text."""
    return users.select(F.col("id").cast("string").alias("id"), "login_name", "user_level",
                        F.date_format("birthday", "yyyy-MM-dd").alias("birthday"), "gender")


def enrich_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs with a valid order date joined to their buyer; pairs with an unknown buyer are dropped.

    Returns sale rows with the line's ``sku_num`` and the pair's log positions.
    """
    day, _ = order_date_hour(F.col("create_time"))
    dated = pairs.withColumn("dt", day).where(F.col("dt").isNotNull())
    buyers = users.select(F.col("id").cast("string").alias("buyer_id"), F.col("gender").alias("user_gender"),
                          "user_level", F.col("birthday").cast("date").alias("birthday"))
    joined = dated.join(buyers, dated["user_id"] == buyers["buyer_id"], "inner")
    return joined.select(F.col("line_id").alias("order_detail_id"), "order_id", "order_status", "create_time",
                         "user_id", "sku_id", "sku_name", "sku_price", "user_gender",
                         user_age(F.col("birthday"), F.col("dt")).alias("user_age"), "user_level", "dt", "sku_num",
                         "line_log_pos", "order_log_pos", "line_row_index", "order_row_index")


def sale_rows(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """One sale row per line id: the pair with the largest line_log_pos, then order_log_pos."""
    enriched = enrich_pairs(pairs, users)
    return latest_per_key(enriched, ["order_detail_id"], SALE_ORDER, SALE_COLUMNS + ["sku_num"] + SALE_ORDER)


def sale_detail(sales: DataFrame) -> DataFrame:
    return sales.select(*SALE_COLUMNS)


def dropped_for_unknown_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Dated pairs whose buyer has no user row: one count."""
    day, _ = order_date_hour(F.col("create_time"))
    ids = users.select(F.col("id").cast("string").alias("buyer_id"))
    dated = pairs.where(day.isNotNull())
    return dated.join(ids, dated["user_id"] == ids["buyer_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("dropped_pairs"))


def distinct_buyers(pairs: DataFrame) -> DataFrame:
    """Distinct non-null buyer ids among paired orders."""
    return pairs.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def lookup_users(users: DataFrame, buyers: DataFrame) -> DataFrame:
    """User records of the given buyers only (a semi join)."""
    dim = user_dimension(users)
    return dim.join(buyers, dim["id"] == buyers["user_id"], "left_semi")


def user_sku_daily_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per day, buyer and product: quantity, distinct orders and amount, with product attributes."""
    qty = whole_number(F.col("sku_num"))
    rows = sales.select("dt", "user_id", "sku_id", "order_id", "sku_price", qty.alias("qty"))
    per = rows.groupBy("dt", "user_id", "sku_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.col("sku_price") * F.col("qty")), F.lit(0)).cast(AMOUNT).alias("amount"))
    attrs = products.select(F.col("id").cast("string").alias("pid"), F.col("sku_name"), "tm_id", "category3_id")
    return per.join(attrs, per["sku_id"] == attrs["pid"], "left").select(
        "dt", "user_id", "sku_id", "sku_name", "tm_id", "category3_id", "quantity", "orders", "amount")


def approx_daily_buyers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per sale day (HyperLogLog++)."""
    return sales.groupBy("dt").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"))
