"""Streaming jobs over log posts and the change feed.

Each ``start_*`` function takes a streaming DataFrame shaped like the input
table and starts the query; the results land in keyed stores under ``out_dir``
and are read with the matching ``read_*`` function. The ingest jobs publish to
topics; what :func:`emporia.sources.topics.topic_source` reads from the log
topics feeds the log jobs by way of :func:`emporia.operators.ingest.topic_posts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.functions.time import utc_date
from emporia.operators import activity, alerts, ingest, orders, sales
from emporia.sources.store import KeyedStore, read_stored
from emporia.sources.topics import publish_to_topics
from emporia.streaming import DEFAULT_TRIGGER

LOG_LATENESS = "3 hours"
FEED_LATENESS = "4 hours"


def _start(frame: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str,
           output_mode: str = "append") -> StreamingQuery:
    writer = (frame.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace this batch's folders only, so a retried batch leaves no duplicates."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").format(fmt).save(path))


def _publish(records: DataFrame, out: str, batch_id: int, kafka_options: dict[str, str] | None) -> None:
    """To the broker when its options are given (a retried batch is sent again), otherwise to topic folders."""
    if kafka_options:
        publish_to_topics(records, f"{out}/topics", kafka_options)
    else:
        _write_batch(records, f"{out}/topics", batch_id, ["topic"])


# ------------------------------------------------------------------ log ingest

def start_log_ingest(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Stamp, archive by day, publish to topics and quarantine, micro-batch by micro-batch."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = ingest.stamp_posts(batch).withColumn("body", F.when(~F.col("well_formed"), F.col("body"))).persist()
        records = ingest.routed_logs(stamped)
        _write_batch(records.select("value", "log_date"), f"{out}/archive", batch_id, ["log_date"], "text")
        _publish(records, out, batch_id, kafka_options)
        _write_batch(ingest.rejected_logs(stamped), f"{out}/quarantine", batch_id, [])
        stamped.unpersist()

    return _start(posts, handle, checkpoint, trigger, "log_ingest")


def read_log_ingest(spark, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir.rstrip('/')}/topics", ingest.LOG_RECORD_SCHEMA).select(
        "post_id", "received_at", "log_date", "topic", "value")


# ------------------------------------------------------------------ change feed

def start_cdc_ingest(entries: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     lateness: str = FEED_LATENESS, kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Flatten kept entries to the two topics; redelivered log positions are dropped with watermarked state."""
    out = out_dir.rstrip("/")
    unique = entries.withWatermark("executed_at", lateness).dropDuplicatesWithinWatermark(["log_pos"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _publish(ingest.cdc_ingest(batch, dedupe=False), out, batch_id, kafka_options)

    return _start(unique, handle, checkpoint, trigger, "cdc_ingest")


def read_cdc_ingest(spark, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir.rstrip('/')}/topics", ingest.CHANGE_RECORD_SCHEMA).select(
        "log_pos", "row_index", "topic", "arrival_time", "value")


def fact_store(spark, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/facts", ["id"], ["log_pos", "row_index"],
                      orders.FACT_SCHEMA, "create_date")


def reject_store(spark, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/rejects", ["log_pos", "row_index"], [],
                      orders.REJECT_SCHEMA, None)


def start_order_facts(entries: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keyed upsert of order facts on id, and quarantine of rejected images, per micro-batch."""
    spark = entries.sparkSession
    facts, rejects = fact_store(spark, out_dir), reject_store(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        images = orders.order_images(batch)
        facts.write_batch(orders.latest_per_key(orders.typed_orders(images), ["id"], ["log_pos", "row_index"],
                                                facts.columns), batch_id)
        rejects.write_batch(orders.order_rejects(images), batch_id)
        batch.unpersist()

    return _start(entries, handle, checkpoint, trigger, "order_facts")


def read_order_facts(spark, out_dir: str) -> DataFrame:
    return fact_store(spark, out_dir).read().select(*orders.FACT_COLUMNS)


def read_order_rejects(spark, out_dir: str) -> DataFrame:
    return reject_store(spark, out_dir).read().select("log_pos", "row_index", "id", "create_time", "reason")


def sale_store(spark, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/sales", ["order_detail_id"], sales.SALE_ORDER, sales.SALE_SCHEMA, "dt")


def start_sale_detail(entries: DataFrame, users_reader, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, lateness: str = FEED_LATENESS,
                      bound_seconds: int = sales.PAIR_BOUND_SECONDS) -> StreamingQuery:
    """Interval-join order and line streams (each buffered for the bound), enrich, keyed write on line id.

    ``users_reader`` returns the user table as it stands; it is called in each
    micro-batch, so changed users are seen by later batches.
    """
    spark = entries.sparkSession
    store = sale_store(spark, out_dir)
    order_side = sales.order_arrivals(orders.order_images(entries, dedupe=False)) \
        .withWatermark("order_arrival", lateness)
    line_side = sales.line_arrivals(orders.order_lines(entries, dedupe=False)) \
        .withWatermark("line_arrival", lateness)
    pairs = sales.pair_orders_and_lines(order_side, line_side, bound_seconds)
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        users = users_reader()
        store.write_batch(sales.sale_rows(batch, users), batch_id)
        _write_batch(sales.dropped_for_unknown_users(batch, users), f"{out}/dropped_for_unknown_users",
                     batch_id, [])
        batch.unpersist()

    return _start(pairs, handle, checkpoint, trigger, "sale_detail")


def read_sale_detail(spark, out_dir: str) -> DataFrame:
    return sale_store(spark, out_dir).read().select(*sales.SALE_COLUMNS)


# ------------------------------------------------------------------ daily active

def dau_store(spark, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/dau", ["log_date", "mid"], ["ts", "post_id"],
                      activity.DAU_SCHEMA, "log_date", smallest=True)


def start_daily_active(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       lateness: str = LOG_LATENESS) -> StreamingQuery:
    """Earliest launch per device and day, in update mode: each batch writes the rows it changed.

    Grouping also by the day window lets state expire once the watermark has
    passed the day; a later batch bringing an earlier launch updates the row.
    """
    spark = posts.sparkSession
    store = dau_store(spark, out_dir)
    launches = (ingest.launch_logs(posts).where(F.col("mid").isNotNull())
                .withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", lateness))
    rest = [c for c in activity.DAU_COLUMNS if c not in ("log_date", "mid", "ts", "post_id")]
    firsts = (launches.groupBy(F.window("event_time", "1 day"), "log_date", "mid")
              .agg(F.min(F.struct("ts", "post_id", *rest)).alias("best"))
              .select("log_date", "mid", *[F.col(f"best.{c}").alias(c) for c in activity.DAU_COLUMNS[2:]]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id)

    return _start(firsts, handle, checkpoint, trigger, "daily_active", output_mode="update")


def read_daily_active(spark, out_dir: str) -> DataFrame:
    return dau_store(spark, out_dir).read().select(*activity.DAU_COLUMNS)


# ------------------------------------------------------------------ alerts

def alert_store(spark, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/alerts", ["alert_id"], ["ts"],
                      alerts.ALERT_SCHEMA, "alert_date")


def start_coupon_alerts(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        lateness: str = LOG_LATENESS) -> StreamingQuery:
    """Sliding-window alert rule in append mode: windows are judged only once the watermark closes them.

    State holds spans of two window lengths, one starting with each window
    length, so an action is kept twice however finely windows slide. A closed
    span is searched for the windows that start in its first half and so lie
    inside it. A click that arrives late still lands in its spans before they
    are emitted, so no alert is written that a later click would withdraw. The
    watermark follows the receive time of actions: filters that do not read
    the time are pushed below it by the optimizer.
    """
    spark = posts.sparkSession
    store = alert_store(spark, out_dir)
    watermarked = posts.withWatermark("received_at", lateness)
    actions = ingest.event_logs(watermarked, keep=["received_at"]).where(F.col("mid").isNotNull())
    window_s = alerts.WINDOW_MS // 1000
    taker = F.when(F.col("event_id") == alerts.COUPON_EVENT, F.col("uid"))
    spans = actions.groupBy("mid", F.window("received_at", f"{2 * window_s} seconds", f"{window_s} seconds")).agg(
        F.collect_set(taker).alias("takers"),
        F.collect_list(F.struct("post_id", "uid", "event_id", "item_id", "ts")).alias("actions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        may_alert = batch.where(F.size("takers") >= alerts.MIN_COUPON_ACCOUNTS)
        windows = alerts.span_alert_windows(may_alert.select(
            "mid", F.unix_millis(F.col("window.start")).alias("span"), "actions"))
        store.write_batch(alerts.throttle_alerts(windows).withColumn("alert_date", utc_date(F.col("ts"))), batch_id)

    return _start(spans, handle, checkpoint, trigger, "coupon_alerts")


def read_coupon_alerts(spark, out_dir: str) -> DataFrame:
    return alert_store(spark, out_dir).read().select(*alerts.ALERT_COLUMNS)
