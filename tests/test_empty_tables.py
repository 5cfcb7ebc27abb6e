"""Every job has a defined result when its tables are empty or nothing in them is stored."""

from __future__ import annotations

import pytest

from emporia.plans import activity, alerts, orders, sales, search
from emporia.sources.tables import TABLES, read_table
from tests.builders import action, posts
from tests.conftest import table_dir

# Builders come first, so that the jobs after them read stored tables without rows.
BUILDERS = [activity.daily_active_devices, orders.order_facts, sales.sale_detail, alerts.coupon_alerts]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, table_dir("sf0.01"), name).limit(0).write.parquet(f"{base}/{name}.parquet")
    return base


def test_figures_of_empty_tables_are_zero(spark, empty):
    for build in BUILDERS:
        build(spark, empty)
    assert [r.dau for r in activity.dau_total(spark, empty).collect()] == [0]
    assert [r.new_mid for r in activity.new_devices(spark, empty).collect()] == [0]
    assert [str(r[1]) for r in orders.order_amount_total(spark, empty).collect()] == ["0.00"]
    assert [(r.today, r.yesterday) for r in activity.dau_today_vs_yesterday(spark, empty).collect()] == [(0, 0)] * 24
    assert [int(r.value) for r in orders.realtime_totals(spark, empty).collect()] == [0, 0, 0]
    assert orders.dashboard_refresh(spark, empty).count() >= 24


def test_a_feed_of_actions_alone(spark, tmp_path):
    posts(spark, [(1, 5, action("m", "u", "coupon"))]).write.parquet(f"{tmp_path}/log_posts.parquet")
    assert activity.daily_active_devices(spark, str(tmp_path)).collect() == []
    assert alerts.coupon_alerts(spark, str(tmp_path)).collect() == []
