"""Log and change-feed ingestion: stamping, routing, typing and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.parsing import after_map, is_flat_object, is_json_object, member_names, stamp_receive_time
from emporia.functions.time import utc_date, utc_hour

LAUNCH_TOPIC = "startup"
ACTION_TOPIC = "event"

LOG_RECORD_SCHEMA = "post_id bigint, received_at timestamp, log_date date, value string, topic string"
CHANGE_RECORD_SCHEMA = "log_pos bigint, row_index int, arrival_time timestamp, value string, topic string"

# JSON keys of log bodies and the column each becomes.
LAUNCH_FIELDS = [("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
                 ("channel", "channel"), ("logType", "log_type"), ("version", "version")]
ACTION_FIELDS = [("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
                 ("logType", "log_type"), ("eventId", "event_id"), ("pageId", "page_id"),
                 ("nextPageId", "next_page_id"), ("itemId", "item_id")]

# Change-feed filter: the source database, the entry type of row changes and
# the tables routed to topics.
SOURCE_DATABASE = "shop_db"
ROW_ENTRY = "ROWDATA"
ROUTED_TABLES = ("order_info", "order_detail")


def parse_once(df: DataFrame, keep: list[str], **parsed) -> DataFrame:
    """Add the ``parsed`` columns, each computed exactly once per row.

    They are produced by a generator (``inline`` of a one-element array), so
    later filters on them stay above it instead of being pushed down as
    copies of the parsing expressions.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in parsed.items()]))))


def stamp_posts(posts: DataFrame) -> DataFrame:
    """Stamp and route received posts; keeps malformed ones, flagged by ``well_formed``.

    Output: post_id, received_at, log_date, topic, value (null when malformed),
    well_formed and the raw body. ``topic`` is the launch topic when the body
    text mentions ``startup`` anywhere (the text test the receivers use).
    """
    ms = F.unix_millis("received_at")
    flagged = parse_once(posts, ["post_id", "received_at", "body"], flat=is_flat_object(F.col("body")))
    checked = parse_once(flagged, ["post_id", "received_at", "body", "flat"],
                         well_formed=F.col("flat") | is_json_object(F.col("body")),
                         names=member_names(F.col("body"), F.col("flat")))
    return parse_once(
        checked, ["post_id", "received_at", "body", "well_formed"],
        log_date=utc_date(ms),
        topic=F.when(F.col("body").contains(LAUNCH_TOPIC), F.lit(LAUNCH_TOPIC)).otherwise(F.lit(ACTION_TOPIC)),
        value=F.when(F.col("well_formed"), stamp_receive_time(F.col("body"), ms, F.col("names"), F.col("flat"))),
    )


def ingest_logs(posts: DataFrame) -> DataFrame:
    """Well-formed posts, stamped with their receive time and routed to a topic."""
    return routed_logs(stamp_posts(posts))


def routed_logs(stamped: DataFrame) -> DataFrame:
    """The well-formed ones of stamped posts (see :func:`stamp_posts`) as topic records."""
    return stamped.where("well_formed").select("post_id", "received_at", "log_date", "topic", "value")


def topic_posts(records: DataFrame) -> DataFrame:
    """Records of the log topics (``value``) as posts again, for every operator that takes posts.

    The stamp in the record is the receive time. Topics carry no post number,
    so a hash of the record stands for it, the same whenever it is read again.
    """
    return records.select(
        F.xxhash64("value").alias("post_id"),
        F.timestamp_millis(F.get_json_object("value", "$.ts").cast("bigint")).alias("received_at"),
        F.col("value").alias("body"))


def quarantine_logs(posts: DataFrame) -> DataFrame:
    """Posts that are not JSON objects, with the reason."""
    return rejected_logs(stamp_posts(posts))


def rejected_logs(stamped: DataFrame) -> DataFrame:
    """The malformed ones of stamped posts (see :func:`stamp_posts`), with the reason."""
    reason = (F.when(F.col("body").isNull() | (F.trim("body") == ""), F.lit("empty_body"))
              .otherwise(F.lit("not_json_object")))
    return stamped.where(~F.col("well_formed")).select("post_id", "received_at", reason.alias("reason"), "body")


def _typed_logs(posts: DataFrame, topic: str, fields: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    schema = ", ".join(f"`{key}` string" for key, _ in fields)
    routed = posts.where(F.col("body").contains(LAUNCH_TOPIC) == F.lit(topic == LAUNCH_TOPIC))
    parsed = parse_once(routed, ["post_id", *keep],
                        ok=F.coalesce(is_json_object(F.col("body")), F.lit(False)),
                        j=F.from_json("body", schema), ts=F.unix_millis("received_at")).where("ok")
    return parsed.select(
        "post_id", *[F.col("j")[key].alias(name) for key, name in fields],
        "ts", utc_date(F.col("ts")).alias("log_date"), utc_hour(F.col("ts")).alias("log_hour"), *keep)


def launch_logs(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed launch records, one per post routed to the launch topic; ``keep`` carries post columns."""
    return _typed_logs(posts, LAUNCH_TOPIC, LAUNCH_FIELDS, keep or [])


def event_logs(posts: DataFrame, keep: list[str] | None = None, only: list[str] | None = None) -> DataFrame:
    """Typed action records, one per post routed to the action topic; ``keep`` carries post columns.

    ``only`` names the columns to read from the bodies, if not all are needed.
    """
    fields = [(key, name) for key, name in ACTION_FIELDS if only is None or name in only]
    return _typed_logs(posts, ACTION_TOPIC, fields, keep or [])


def route_by_log_type(body_json: DataFrame) -> DataFrame:
    """Routing on the declared ``logType`` instead of the text test."""
    return body_json.withColumn(
        "type_topic", F.when(F.col("log_type") == LAUNCH_TOPIC, F.lit(LAUNCH_TOPIC)).otherwise(F.lit(ACTION_TOPIC)))


def misrouted_logs(posts: DataFrame) -> DataFrame:
    """Well-formed posts whose text routing disagrees with routing by ``logType``."""
    text_topic = F.when(F.col("body").contains(LAUNCH_TOPIC), F.lit(LAUNCH_TOPIC)).otherwise(F.lit(ACTION_TOPIC))
    parsed = parse_once(posts, ["post_id"], ok=F.coalesce(is_json_object(F.col("body")), F.lit(False)),
                        text_topic=text_topic,
                        j=F.from_json("body", "`mid` string, `logType` string")).where("ok")
    typed = route_by_log_type(parsed.select("post_id", "text_topic", F.col("j.mid").alias("mid"),
                                            F.col("j.logType").alias("log_type")))
    return (typed.where(F.col("text_topic") != F.col("type_topic"))
            .select("post_id", "mid", "log_type", "text_topic", "type_topic"))


def late_posts(posts: DataFrame, threshold_seconds: int = 60, block_size: int = 1 << 20) -> DataFrame:
    """Posts received more than ``threshold_seconds`` before the latest earlier post.

    "Earlier" is post_id order, the order posts are archived and streamed.
    The running maximum is computed in blocks of ``block_size`` post ids: a
    per-block maximum (one row per block) gives each block the maximum of
    all blocks before it, and a window inside each block finishes the job,
    so no task sees more than one block.
    """
    ids = posts.select("post_id", "received_at", F.floor(F.col("post_id") / F.lit(block_size)).alias("block"))
    block_max = ids.groupBy("block").agg(F.max("received_at").alias("block_high"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("block", F.max("block_high").over(before).alias("prior_high"))
    inside = Window.partitionBy("block").orderBy("post_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ids.withColumn("local_high", F.max("received_at").over(inside)).join(prefix, "block", "left")
    high = F.greatest("local_high", "prior_high")
    behind = F.unix_micros(high) - F.unix_micros("received_at")
    return (ranked.where(behind > F.lit(threshold_seconds * 1_000_000))
            .select("post_id", "received_at", F.floor(behind / F.lit(1000)).cast("bigint").alias("behind_ms")))


# ---------------------------------------------------------------- change feed

def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per change-feed entry: redelivered copies (same log_pos) count once."""
    return entries.dropDuplicates(["log_pos"])


def kept_entry(table_names: tuple[str, ...] = ROUTED_TABLES, event_types: tuple[str, ...] = ("INSERT",)):
    """Predicate for entries the ingest keeps."""
    return ((F.col("database") == SOURCE_DATABASE) & (F.col("entry_type") == ROW_ENTRY)
            & F.col("table_name").isin(*table_names) & F.col("event_type").isin(*event_types))


def flatten_rows(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of each entry's rows, with its 0-based ``row_index``."""
    return entries.select("log_pos", "executed_at", "table_name", "event_type", *(extra or []),
                          F.posexplode("rows").alias("row_index", "row"))


def cdc_records(entries: DataFrame, extra: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Kept change-feed rows as flat records: log_pos, row_index, topic, arrival_time, image map.

    Filtering happens before de-duplication so only routed entries are shuffled.
    A stream passes ``dedupe=False`` and removes redeliveries with watermarked
    state or a keyed sink instead.
    """
    kept = entries.where(kept_entry() & (F.size("rows") > 0))
    rows = flatten_rows(distinct_entries(kept) if dedupe else kept, extra)
    return rows.select("log_pos", F.col("row_index").cast("int").alias("row_index"),
                       F.col("table_name").alias("topic"), F.col("executed_at").alias("arrival_time"),
                       after_map(F.col("row.after")).alias("image"), *(extra or []))


def cdc_ingest(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order and order-line records as JSON values on their topics."""
    return cdc_records(entries, dedupe=dedupe).select("log_pos", "row_index", "topic", "arrival_time",
                                                       F.to_json("image").alias("value"))


def cdc_dropped_entries(entries: DataFrame) -> DataFrame:
    """Entries the ingest drops, counted by the first reason that applies, plus redeliveries."""
    reason = (F.when(F.col("entry_type").isNull() | (F.col("entry_type") != ROW_ENTRY), "not_rowdata")
              .when(F.col("database").isNull() | (F.col("database") != SOURCE_DATABASE), "other_database")
              .when(~F.coalesce(F.col("table_name").isin(*ROUTED_TABLES), F.lit(False)), "other_table")
              .when(F.col("event_type").isNull() | (F.col("event_type") != "INSERT"), "not_insert")
              .when(F.col("rows").isNull() | (F.size("rows") == 0), "no_rows"))
    dropped = (distinct_entries(entries).select(reason.alias("reason")).where(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count(F.lit(1)).alias("entries")))
    redelivered = (entries.agg((F.count(F.lit(1)) - F.count_distinct("log_pos")).alias("entries"))
                   .where(F.col("entries") > 0).select(F.lit("redelivered").alias("reason"), "entries"))
    return dropped.unionByName(redelivered)
