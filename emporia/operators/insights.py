"""What app logs and the order feed tell together: retention, funnels, attribution, product days and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.parsing import whole_number
from emporia.functions.time import utc_date
from emporia.operators.alerts import CLICK_EVENT, COUPON_EVENT
from emporia.operators.ingest import LAUNCH_TOPIC
from emporia.operators.orders import FACT_COLUMNS, latest_per_key, order_change_events, typed_orders
from emporia.operators.sales import AMOUNT

CART_EVENT = "addCart"
# Action counts of the product summary: column and event id.
PRODUCT_ACTIONS = {"clicks": CLICK_EVENT, "carts": CART_EVENT, "favors": "addFavor", "comments": "addComment",
                   "coupons": COUPON_EVENT}
FUNNEL_STEPS = ["launch", "click", "cart", "order"]


def device_retention(dau: DataFrame) -> DataFrame:
    """Per day of first launch and day since: how many of that day's new devices were active again.

    The grid runs to the latest day of any device; days without returning
    devices have zeros. Devices are reduced to counts per pair of days before
    anything is joined.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    cells = (dau.select("log_date", first.alias("first_day"))
             .groupBy("first_day", F.date_diff("log_date", "first_day").alias("day_no")).agg(F.count(F.lit(1)).alias("devices")))
    last = dau.agg(F.max("log_date")).scalar()
    grid = (cells.where("day_no = 0").select("first_day", F.col("devices").alias("cohort_size"), last.alias("last"))
            .select("first_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.date_diff("last", "first_day"))).alias("day_no")))
    devices = F.coalesce("devices", F.lit(0))
    return grid.join(cells, ["first_day", "day_no"], "left").select(
        "first_day", "day_no", "cohort_size", devices.alias("devices"), (devices / F.col("cohort_size")).alias("rate"))


def _acts(rows: DataFrame, account: str, ts) -> DataFrame:
    return rows.where(F.col(account) != "").select(utc_date(ts).alias("day"), F.col(account).alias("account"), ts.alias("ts"))


def purchase_funnel(launches: DataFrame, actions: DataFrame, images: DataFrame) -> DataFrame:
    """Per day and step: accounts that launched, then clicked a product, then filled a cart, then ordered.

    An account reaches a step at its first such act not earlier than the step
    before; each day stands alone. Every step keeps one moment per account
    and day, so repeated rows change nothing.
    """
    at = F.col("ts")
    ordered = images.select(F.try_element_at("image", F.lit("user_id")).alias("user_id"), F.unix_millis("arrival_time").alias("ts"))
    later = [_acts(actions.where(F.col("event_id") == CLICK_EVENT), "uid", at),
             _acts(actions.where(F.col("event_id") == CART_EVENT), "uid", at), _acts(ordered, "user_id", at)]
    reached = _acts(launches, "uid", at).groupBy("day", "account").agg(F.min("ts").alias("at1"))
    for n, acts in enumerate(later, 1):
        moments = [f"at{i}" for i in range(1, n + 1)]
        reached = reached.join(acts, ["day", "account"], "left").groupBy("day", "account", *moments).agg(
            F.min(F.when(F.col("ts") >= F.col(f"at{n}"), F.col("ts"))).alias(f"at{n + 1}"))
    counts = reached.groupBy("day").agg(*(F.count(f"at{i}").alias(s) for i, s in enumerate(FUNNEL_STEPS, 1)))
    steps = F.array(*(F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step"), F.col(s).alias("accounts"))
                      for i, s in enumerate(FUNNEL_STEPS, 1)))
    return counts.select("day", "launch", F.inline(steps)).select(
        "day", "step_no", "step", "accounts", (F.col("accounts") / F.col("launch")).alias("rate"))


def order_attribution(images: DataFrame, launches: DataFrame) -> DataFrame:
    """Each order with the last launch its buyer made before it, however long ago; null where there is none.

    Launches and orders of an account are ordered within single days, and
    each day starts from the last launch of the days before it, so a busy
    account is spread over as many tasks as it has days.
    """
    facts = latest_per_key(typed_orders(images.withColumn("taken_at", F.unix_millis("arrival_time"))), ["id"],
                           ["log_pos", "row_index"], FACT_COLUMNS + ["row_index", "taken_at"])
    order = F.struct("id", "user_id", "create_date", "total_amount").alias("order")
    named = F.coalesce(F.col("user_id") != "", F.lit(False))
    launch = F.struct("ts", "post_id", "mid", "channel").alias("launch")
    started = launches.where((F.col("log_type") == LAUNCH_TOPIC) & F.col("uid").isNotNull()).select(
        F.col("uid").alias("account"), F.col("ts").alias("at"), launch)
    acts = (facts.where(named).select(F.col("user_id").alias("account"), F.col("taken_at").alias("at"), order)
            .unionByName(started, allowMissingColumns=True).withColumn("day", utc_date(F.col("at"))))
    earlier_days = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = acts.groupBy("account", "day").agg(F.max("launch").alias("launch")).select(
        "account", "day", F.max("launch").over(earlier_days).alias("before"))
    so_far = Window.partitionBy("account", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (acts.withColumn("same_day", F.max("launch").over(so_far)).where(F.col("order").isNotNull())
                .join(days, ["account", "day"]).select("order", "at", F.coalesce("same_day", "before").alias("launch")))
    nameless = facts.where(~named).select(order, F.col("taken_at").alias("at"))
    return credited.unionByName(nameless, allowMissingColumns=True).select(
        "order.*", F.col("launch.post_id").alias("launch_post_id"), "launch.mid", "launch.channel",
        F.floor((F.col("at") - F.col("launch.ts")) / 1000).alias("seconds_since"))


def order_status_history(entries: DataFrame) -> DataFrame:
    """Every unbroken period in which an order had one status, from the entry that began it to the one that ended it."""
    events = order_change_events(entries, ["executed_at"])
    left = latest_per_key(events, ["id", "log_pos"], ["row_index"], ["id", "log_pos", "row_index", "executed_at", "op", "order_status"])
    gone = F.col("op") == "DELETE"
    states = left.select("id", "log_pos", "executed_at", F.struct(
        gone.alias("gone"), F.when(~gone, F.col("order_status")).alias("status")).alias("state"))
    own = Window.partitionBy("id").orderBy("log_pos")
    changes = (states.withColumn("prior", F.lag("state").over(own)).where(~F.col("state").eqNullSafe(F.col("prior")))
               .withColumn("valid_to", F.lead("executed_at").over(own)))
    return changes.where("not state.gone").select(
        "id", F.col("log_pos").alias("from_log_pos"), F.col("state.status").alias("order_status"),
        F.col("executed_at").alias("valid_from"), "valid_to")


def product_day_summary(actions: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and product: app actions of each kind, devices, orders, quantity and amount; zeros where absent.

    Actions are first counted per device, so a busy device or product is
    reduced before it meets the others.
    """
    per_device = (actions.where(F.col("item_id").isNotNull() & F.col("event_id").isin(*PRODUCT_ACTIONS.values()))
                  .groupBy(F.col("log_date").alias("day"), F.col("item_id").alias("sku_id"), "mid")
                  .agg(*(F.count_if(F.col("event_id") == e).alias(c) for c, e in PRODUCT_ACTIONS.items())))
    acted = per_device.groupBy("day", "sku_id").agg(
        *(F.sum(c).alias(c) for c in PRODUCT_ACTIONS), F.count("mid").alias("devices"))
    qty = whole_number(F.col("sku_num"))
    sold = sales.where(F.col("sku_id").isNotNull()).groupBy(F.col("dt").alias("day"), "sku_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(qty).alias("quantity"), F.sum(F.col("sku_price") * qty).alias("amount"))
    attributes = products.select(F.col("id").cast("string").alias("sku_id"), "sku_name", "tm_id", "category3_id")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*PRODUCT_ACTIONS, "devices", "orders", "quantity")]
    return acted.join(sold, ["day", "sku_id"], "full").join(attributes, "sku_id", "left").select(
        "day", "sku_id", "sku_name", "tm_id", "category3_id", *counts, F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often they do than by chance (lift)."""
    baskets = lines.where((F.col("order_id") != "") & (F.col("sku_id") != "")).select("order_id", "sku_id").distinct()
    first, second = (baskets.select("order_id", F.col("sku_id").alias(f"sku_{k}")) for k in "ab")
    pairs = (first.join(second, "order_id").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")))
    per_product = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    for k in "ab":
        pairs = pairs.join(per_product.select(F.col("sku_id").alias(f"sku_{k}"), F.col("n").alias(f"orders_{k}")), f"sku_{k}")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
