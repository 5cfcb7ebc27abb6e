"""Laws the results obey on the real tables, approximation bounds, idempotent writes and plan shape."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from emporia.operators import ingest
from emporia.plans import activity, alerts, activity_sql, orders, sales, sales_sql, search
from emporia.session import shared_dir
from tests.builders import action, posts
from tests.compare import assert_same, spark_rows
from tests.conftest import duck, table_dir

BASE = "sf0.01"


def fresh(spark, name):
    return f"{shared_dir(spark)}/emporia-tests/{name}-{uuid.uuid4().hex[:8]}"


def test_hours_add_up_to_the_day(spark):
    base = table_dir(BASE)
    total = activity.dau_total(spark, base).first().dau
    assert activity.dau_hourly(spark, base).agg(F.sum("dau")).first()[0] == total
    both = activity.dau_today_vs_yesterday(spark, base).agg(F.sum("today"), F.sum("yesterday")).first()
    assert both[0] == total
    assert both[1] == activity.dau_total(spark, base, "2024-06-06").first().dau
    amount = orders.order_amount_total(spark, base).first().order_amount
    assert orders.order_amount_hourly(spark, base).agg(F.sum("amount")).first()[0] == amount


def test_new_devices_over_all_days_count_every_device(spark):
    base = table_dir(BASE)
    days = [r.log_date for r in activity.daily_active_devices(spark, base).select("log_date").distinct().collect()]
    total = sum(activity.new_devices(spark, base, d).first().new_mid for d in days)
    assert total == activity.launches(spark, base).where("mid is not null").select("mid").distinct().count()


def test_unseen_devices_complete_the_earlier_load(spark):
    base = table_dir(BASE)
    cut_ms = 1717761600000
    before = activity.activity.first_launch_per_device(
        activity.launches(spark, base).where(F.col("ts") < cut_ms))
    combined = before.unionByName(activity.unseen_devices(spark, base))
    merged = activity.activity.first_launch_per_device(combined)
    assert_same(spark_rows(merged), spark_rows(activity.daily_active_devices(spark, base)), "unseen law")


def test_approximate_counts_stay_within_bounds(spark):
    base = table_dir(BASE)
    exact = {r[0]: r[1] for r in duck(base).execute(activity_sql.DAU_APPROX_EXACT_SQL).fetchall()}
    approx = {r.log_date: r.approx_dau for r in activity.dau_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 2 if n < 40 else 0)
    exact = {r[0]: r[1] for r in duck(base).execute(sales_sql.APPROX_DAILY_BUYERS_EXACT_SQL).fetchall()}
    approx = {r.dt: r.approx_buyers for r in sales.approx_daily_buyers(spark, base).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_facets_add_up_to_the_total(spark):
    base = table_dir(BASE)
    total = search.search_total(spark, base).first().total
    ages = search.age_band_distribution(spark, base).agg(F.sum("value")).first()[0]
    hits = search.keyword_search_hits(spark, base)
    assert ages == hits.where("user_age is not null").count() and hits.count() == total
    levels = search.terms_facet(spark, base).agg(F.sum("hits")).first()[0]
    assert levels == hits.where("user_level is not null").count()
    shares = search.facet_share(spark, base).groupBy("facet").agg(F.sum("percent")).collect()
    assert all(abs(r[1] - 100) < 1e-9 for r in shares if r[1] is not None)


def test_building_a_table_twice_leaves_it_unchanged(spark):
    base = table_dir(BASE)
    path = fresh(spark, "dau")
    first = spark_rows(activity.build_daily_active_devices(spark, base, path))
    second = spark_rows(activity.build_daily_active_devices(spark, base, path))
    assert first == second


def test_applying_order_changes_twice_leaves_the_state_unchanged(spark):
    from emporia.sources.tables import read_table
    entries = read_table(spark, table_dir(BASE), "binlog_entries")
    path = fresh(spark, "state")
    first = spark_rows(orders.merge_order_changes(entries, path))
    second = spark_rows(orders.merge_order_changes(entries, path))
    assert first == second


def test_compaction_equals_the_fact_table_for_any_block_size(spark):
    base = table_dir(BASE)
    expected = spark_rows(orders.order_facts(spark, base))
    for block in (7, 1000):
        assert_same(spark_rows(orders.order_table_compaction(spark, base, block)), expected, f"block {block}")


def test_serving_reads_prune_day_partitions_of_the_stored_table(spark):
    base = table_dir(BASE)
    activity.daily_active_devices(spark, base)
    plan = activity.dau_total(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2024-06-07" in plan


def test_raw_log_reads_push_the_day_range_into_the_scan(spark):
    import datetime as dt
    day = dt.date(2024, 6, 7)
    scan = activity.launches(spark, table_dir(BASE), since=day, until=day)
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(received_at" in text


def test_compaction_keeps_rows_without_a_day_and_joins_later_batches(spark):
    from emporia.operators import orders as ops
    from emporia.sources.store import KeyedStore
    from emporia.sources.tables import read_table
    entries = read_table(spark, table_dir(BASE), "binlog_entries")
    store = KeyedStore(spark, fresh(spark, "keyed"), ["id"], ["log_pos", "row_index"],
                       ops.FACT_COLUMNS + ["row_index"], "create_date")
    orders.write_fact_batches(entries, store, 500)
    store.compact()
    store.compact()
    expected = spark_rows(ops.order_facts(ops.order_images(entries)))
    assert_same(spark_rows(store.read().select(*ops.FACT_COLUMNS)), expected, "compaction")
    later = store.read().limit(1).select(
        *[F.lit(None).cast("date").alias(c) if c == "create_date" else F.lit("new").alias(c) if c == "id" else F.col(c)
          for c in store.columns])
    store.write_batch(later, 9)
    store.compact()
    assert store.read().count() == len(expected) + 1
    orders.write_fact_batches(entries, store, 500)
    assert_same(spark_rows(store.read().select(*ops.FACT_COLUMNS)), expected, "rebuild")


def test_serving_follows_a_changed_input(spark):
    from tests.builders import launch, posts
    base = fresh(spark, "growing")
    day = "2024-01-01"
    posts(spark, [(1, 1, launch("m1"))]).write.parquet(f"{base}/log_posts.parquet")
    activity.daily_active_devices(spark, base)
    assert activity.dau_total(spark, base, day).first()[-1] == 1
    posts(spark, [(2, 2, launch("m2"))]).write.mode("append").parquet(f"{base}/log_posts.parquet")
    assert activity.dau_total(spark, base, day).first()[-1] == 2


def test_replaying_a_batch_leaves_the_keyed_store_unchanged(spark):
    from emporia.operators import orders as ops
    from emporia.sources.store import KeyedStore
    from emporia.sources.tables import read_table
    images = ops.order_images(read_table(spark, table_dir(BASE), "binlog_entries"))
    facts = ops.latest_per_key(ops.typed_orders(images), ["id"], ["log_pos", "row_index"],
                               ops.FACT_COLUMNS + ["row_index"])
    store = KeyedStore(spark, fresh(spark, "replay"), ["id"], ["log_pos", "row_index"],
                       ops.FACT_COLUMNS + ["row_index"], "create_date")
    store.write_batch(facts, 0)
    once = spark_rows(spark.read.parquet(store.batches_path))
    store.write_batch(facts, 0)
    assert spark_rows(spark.read.parquet(store.batches_path)) == once


def test_hourly_series_maps_hold_the_hourly_queries(spark):
    import datetime as dt
    base = table_dir(BASE)
    day, before = dt.date(2024, 6, 7), dt.date(2024, 6, 6)
    m = orders.hourly_series_map(spark, base, day, "dau").first()
    assert {k: int(v) for k, v in m.today.items()} == {r.log_hour: r.dau for r in activity.dau_hourly(spark, base, day).collect()}
    assert {k: int(v) for k, v in m.yesterday.items()} == {
        r.log_hour: r.dau for r in activity.dau_hourly(spark, base, before).collect()}
    m = orders.hourly_series_map(spark, base, day, "order_amount").first()
    assert m.today == {r.create_hour: r.amount for r in orders.order_amount_hourly(spark, base, day).collect()}
    assert m.metric == "order_amount"


def test_search_report_agrees_with_its_parts(spark):
    base = table_dir(BASE)
    r = search.sale_search_report(spark, base).first()
    assert r.total == search.search_total(spark, base).first().total
    assert [(o.name, o.value) for o in r.stats[0].options] == [
        (g.name, g.value) for g in search.gender_distribution(spark, base).orderBy(F.desc("value"), "gender").collect()]
    ages = {a.name: a.value for a in search.age_band_distribution(spark, base).collect()}
    assert {o.name: o.value for o in r.stats[1].options} == ages
    page = [p.order_detail_id for p in search.search_page(spark, base).orderBy("rank").collect()]
    assert [d.order_detail_id for d in r.detail] == page


def test_dashboard_series_add_up_to_the_headline_totals(spark):
    base = table_dir(BASE)
    totals = {r.id: r.value for r in orders.realtime_totals(spark, base).collect()}
    sums = {r.metric: r[1] for r in orders.dashboard_refresh(spark, base).groupBy("metric").agg(F.sum("today")).collect()}
    assert sums["dau"] == totals["dau"] and sums["order_amount"] == totals["order_amount"]


def test_a_post_is_checked_once_when_it_is_stamped(spark):
    plan = ingest.stamp_posts(posts(spark, [(1, 0, action("m", "u", "coupon"))]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("schemaofvariant(") == 1


def test_each_batch_of_a_day_is_written_as_one_file(spark):
    from emporia.sources.tables import read_table
    store = orders.fact_store(spark, fresh(spark, "one-file"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else a small table is written by one task anyway
    try:
        orders.write_fact_batches(read_table(spark, table_dir(BASE), "binlog_entries"), store, 500)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = spark.read.parquet(store.batches_path).select("create_date", "batch_id", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("create_date", "batch_id").count().agg(F.max("count")).first()[0] == 1


def test_alert_windows_read_events_that_were_parsed_before(spark):
    plan = alerts.coupon_alert_windows(spark, table_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan
