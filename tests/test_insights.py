"""Hand-written cases of the jobs that follow orders and accounts over time."""

from __future__ import annotations

from emporia.operators import ingest, insights, orders
from emporia.plans import insights as jobs
from emporia.plans.orders import order_current_state
from tests.builders import action, at, entries, image, launch, order, posts
from tests.compare import assert_same, spark_rows
from tests.conftest import table_dir


def test_status_periods_end_at_the_next_status_or_delete(spark):
    # Made-up statuses: an unchanged one, a change, a delete and an order set again.
    feed = entries(spark, [(n, n, "order_info", [image(id="7", order_status=s)]) for n, s in
                           enumerate(["1001", "1001", "1002", "", "1002"], 1)])
    feed = feed.selectExpr("* except (event_type, rows)", "if(log_pos = 4, 'DELETE', 'UPDATE') as event_type",
                           "transform(rows, r -> named_struct('before', r.after, 'after', r.after)) as rows")
    assert spark_rows(insights.order_status_history(feed.union(feed))) == [
        ("7", 1, "1001", at(1).replace(tzinfo=None), at(3).replace(tzinfo=None)),
        ("7", 3, "1002", at(3).replace(tzinfo=None), at(4).replace(tzinfo=None)),
        ("7", 5, "1002", at(5).replace(tzinfo=None), None)]


def test_open_periods_are_the_current_state(spark):
    for scale in ("sf0.01", "odd"):
        base = table_dir(scale)
        still = jobs.order_status_history(spark, base).where("valid_to is null").select("id", "order_status")
        assert_same(spark_rows(still), spark_rows(order_current_state(spark, base).select("id", "order_status")), scale)


def test_a_click_before_the_launch_does_not_count(spark):
    logs = posts(spark, [(1, 5, action("m", "u", "clickItem")), (2, 10, launch("m", "u")), (3, 20, action("m", "u", "addCart"))])
    feed = entries(spark, [(1, 30, "order_info", [order("1", "u")])])
    steps = insights.purchase_funnel(ingest.launch_logs(logs), ingest.event_logs(logs), orders.order_images(feed))
    assert [r.accounts for r in steps.orderBy("step_no").collect()] == [1, 0, 0, 0]


def test_an_order_is_credited_to_a_launch_of_an_earlier_day(spark):
    logs = posts(spark, [(1, 5, launch("old", "u")), (2, 300_000, launch("later", "u"))])
    feed = entries(spark, [(1, 200_000, "order_info", [order("1", "u"), order("2", "")])])
    rows = insights.order_attribution(orders.order_images(feed), ingest.launch_logs(logs)).orderBy("id").collect()
    assert [(r.mid, r.seconds_since) for r in rows] == [("old", 199_995), (None, None)]
