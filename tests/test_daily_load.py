"""Loading day by day gives the same tables as one build, reads each input file once and leaves other days alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from emporia.operators import activity, orders, sales
from emporia.plans import activity as activity_jobs
from emporia.plans import daily_load, daily_load_sql
from emporia.plans import orders as order_jobs
from emporia.plans import sales as sale_jobs
from tests.builders import entries, launch, line, order, posts, users
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck, table_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_report_equals_one_build(spark, scale):
    base = table_dir(scale)
    assert_same(spark_rows(daily_load.daily_table_load(spark, base)), duck_rows(duck(base), daily_load_sql.DAILY_TABLE_LOAD_SQL), scale)


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_days_loaded_one_by_one_equal_one_build(spark, tmp_path):
    base = str(tmp_path / "in")
    day = 86_400
    posts(spark, [(1, 5, launch("a")), (2, day + 5, launch("a")), (3, day + 9, launch("b"))]).write.parquet(f"{base}/log_posts.parquet")
    users(spark, [(1, "F", None)]).write.parquet(f"{base}/user_info.parquet")
    feed = f"{base}/binlog_entries.parquet"
    entries(spark, [
        # The order arrives before midnight, one line after it.
        (1, day - 60, "order_info", [order("1", create_time="2024-01-01 23:59:00")]),
        (2, day + 60, "order_detail", [line("l1", "1")]),
        # A line that is sent again for an order of the next day counts there only.
        (3, day - 50, "order_detail", [line("l2", "1")]),
        (4, day + 100, "order_info", [order("2", create_time="2024-01-02 00:01:00")]),
        (5, day + 110, "order_detail", [line("l2", "2")]),
    ]).coalesce(1).write.parquet(feed)
    tables = daily_load.DailyTables(spark, base, str(tmp_path / "out"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tables.build_before(first)
    assert tables.report().collect() == []
    tables.load_day(first)
    before = files_of(tmp_path / "out" / "sale_detail" / "dt=2024-01-01")
    assert tables.records.refresh() == 0

    # An order moves to the next day in a file that comes later; only this file is read.
    entries(spark, [(6, day + 200, "order_info", [order("3", create_time="2024-01-02 00:02:00")])]).coalesce(1) \
        .write.mode("append").parquet(feed)
    assert tables.records.refresh() == 1
    tables.load_day(second)
    once = {name: spark_rows(tables.read(name)) for name in daily_load.TABLES}
    tables.load_day(second)
    assert before and files_of(tmp_path / "out" / "sale_detail" / "dt=2024-01-01") == before
    full = {"daily_active_devices": activity_jobs.dau_rows(spark, base).select(*activity.DAU_COLUMNS),
            "order_facts": order_jobs.facts(spark, base).select(*orders.FACT_COLUMNS),
            "sale_detail": sale_jobs.sale_rows(spark, base).select(*sales.SALE_COLUMNS)}
    for name, rows in full.items():
        assert spark_rows(tables.read(name)) == once[name]
        assert_same(spark_rows(tables.read(name).select(*rows.columns)), spark_rows(rows), name)
    assert {(r.order_detail_id, str(r.dt)) for r in tables.read("sale_detail").collect()} == {
        ("l1", "2024-01-01"), ("l2", "2024-01-02")}


def test_a_removed_input_file_is_noticed(spark, tmp_path):
    base = str(tmp_path / "in")
    feed = f"{base}/binlog_entries.parquet"
    entries(spark, [(1, 0, "order_info", [order("1")])]).write.parquet(feed)
    tables = daily_load.DailyTables(spark, base, str(tmp_path / "out"))
    tables.records.refresh()
    entries(spark, [(2, 0, "order_info", [order("2")])]).write.mode("overwrite").parquet(feed)
    with pytest.raises(ValueError):
        tables.records.refresh()
