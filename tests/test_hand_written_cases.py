"""Operators on small hand-written inputs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from emporia.functions.parsing import after_map, plain_decimal, whole_number
from emporia.operators import activity, ingest, orders, sales, search, serving
from emporia.sources.tables import accept_repeated_members
from tests.builders import T0, action, entries, launch, line, order, posts, users

DAY1 = T0.date()


def test_earliest_launch_wins_per_day_whatever_the_arrival_order(spark):
    p = posts(spark, [(1, 7200, launch("m")), (2, 3600, launch("m")), (3, 60, launch("m")), (4, 90000, launch("m"))])
    rows = activity.first_launch_per_device(ingest.launch_logs(p)).orderBy("log_date").collect()
    assert [(r.log_date, r.post_id) for r in rows] == [(DAY1, 3), (DAY1 + dt.timedelta(days=1), 4)]


def test_launches_either_side_of_midnight_are_two_days(spark):
    p = posts(spark, [(1, 86399, launch("m")), (2, 86400, launch("m"))])
    assert activity.first_launch_per_device(ingest.launch_logs(p)).count() == 2


def test_ties_on_time_go_to_the_smallest_post_id(spark):
    p = posts(spark, [(9, 10, launch("m", "a")), (4, 10, launch("m", "b"))])
    assert activity.first_launch_per_device(ingest.launch_logs(p)).first().uid == "b"


def test_unseen_devices_keep_only_devices_new_after_the_cut(spark):
    p = posts(spark, [(1, 100, launch("old")), (2, 5000, launch("old")), (3, 6000, launch("new")),
                      (4, 7000, launch("new"))])
    got = activity.unseen_devices(ingest.launch_logs(p), T0 + dt.timedelta(seconds=4000)).collect()
    assert [(r.mid, r.post_id) for r in got] == [("new", 3)]


def test_malformed_posts_are_quarantined_not_ingested(spark):
    p = posts(spark, [(1, 1, "{bad"), (2, 2, ""), (3, 3, '{"logType":"event","mid":"m"}'), (4, 4, "[1,2]")])
    assert sorted(r.post_id for r in ingest.ingest_logs(p).collect()) == [3]
    reasons = {r.post_id: r.reason for r in ingest.quarantine_logs(p).collect()}
    assert reasons == {1: "not_json_object", 2: "empty_body", 4: "not_json_object"}


def test_text_routing_sends_an_action_mentioning_startup_to_the_launch_topic(spark):
    body = {"logType": "event", "mid": "m", "eventId": "addCart", "pageId": "startup"}
    p = posts(spark, [(1, 1, body)])
    assert ingest.ingest_logs(p).first().topic == "startup"
    mis = ingest.misrouted_logs(p).first()
    assert (mis.text_topic, mis.type_topic, mis.log_type) == ("startup", "event", "event")
    assert ingest.launch_logs(p).count() == 1 and ingest.event_logs(p).count() == 0


def test_numbers_in_action_logs_become_their_json_text(spark):
    p = posts(spark, [(1, 1, action("m", "u", "coupon", item=42))])
    r = ingest.event_logs(p).first()
    assert (r.item_id, r.page_id, r.next_page_id) == ("42", "3", "4")


def _alert_posts(spark, extra=()):
    rows = [(1, 10, action("m", "a", "coupon")), (2, 20, action("m", "b", "coupon")),
            (3, 30, action("m", "c", "coupon"))]
    return posts(spark, rows + list(extra))


def _pairs(spark, rows):
    e = entries(spark, rows)
    return sales.pair_orders_and_lines(sales.order_arrivals(orders.order_images(e)),
                                       sales.line_arrivals(orders.order_lines(e)))


def test_pairs_form_whichever_side_arrives_first_within_the_bound(spark):
    assert _pairs(spark, [(1, 0, "order_info", [order("1")]), (2, 1, "order_detail", [line("10", "1")])]).count() == 1
    assert _pairs(spark, [(2, 2, "order_detail", [line("10", "1")]), (5, 20, "order_info", [order("1")])]).count() == 1
    got = _pairs(spark, [(1, 0, "order_info", [order("1")]), (2, 1800, "order_detail", [line("10", "1")]),
                         (3, 1801, "order_detail", [line("11", "1")])]).collect()
    assert [r.line_id for r in got] == ["10"]


def test_full_join_reports_orphans_on_both_sides(spark):
    e = entries(spark, [(1, 0, "order_info", [order("1")]), (2, 5, "order_detail", [line("10", "2")])])
    joined = sales.order_detail_full_join(sales.order_arrivals(orders.order_images(e)),
                                          sales.line_arrivals(orders.order_lines(e)))
    assert sorted((r.order_id, r.status) for r in joined.collect()) == [("1", "order_only"), ("2", "line_only")]


def test_unknown_users_are_dropped_and_counted(spark):
    p = _pairs(spark, [(1, 0, "order_info", [order("1", user_id="7"), order("2", user_id="8")]),
                       (2, 5, "order_detail", [line("10", "1"), line("11", "2")])])
    u = users(spark, [(7, "F", dt.date(2000, 1, 1))])
    rows = sales.sale_rows(p, u).collect()
    assert [(r.order_detail_id, r.user_gender, r.user_age) for r in rows] == [("10", "F", 24)]
    assert sales.dropped_for_unknown_users(p, u).first()[0] == 1


def test_wide_row_images_become_maps_in_time_that_grows_with_their_columns(spark):
    # Made-up images of 3,000 columns: comparing all names with all others takes minutes.
    images = spark.range(100).selectExpr("id", "transform(sequence(1, 3000), i -> struct(string(i) as name, string(i + id) as value)) as image")
    whole = images.select("id", after_map(F.col("image")).alias("m")).where("size(m) = 3000 and m['7'] = id + 7")
    assert whole.where("id = 1").count() == 1  # also starts what later runs find ready
    start = time.monotonic()
    assert whole.count() == 100 and time.monotonic() - start < 20


def test_repeated_names_in_an_image_keep_the_last_value(spark):
    e = entries(spark, [(1, 0, "order_info", [order("1") + [{"name": "total_amount", "value": "99.00"}]])])
    assert str(orders.order_facts(orders.order_images(e)).first().total_amount) == "99.00"


def test_short_create_time_is_rejected_and_empty_amount_is_null(spark):
    e = entries(spark, [(1, 0, "order_info", [order("1", create_time="2024-01-0"), image_amount_empty()])])
    imgs = orders.order_images(e)
    assert [r.reason for r in orders.order_rejects(imgs).collect()] == ["bad_create_time"]
    facts = orders.order_facts(imgs).collect()
    assert [(f.id, f.total_amount, f.consignee, f.consignee_tel) for f in facts] == [("2", None, "张**", "138****5678")]


def image_amount_empty():
    return [x if x["name"] != "total_amount" else {"name": "total_amount", "value": ""} for x in order("2")]


def _sales_rows(spark, n, day=dt.date(2024, 6, 7), name="小米 手机"):
    data = [(str(i), "o", "1001", "t", "1", "1", name, None, "M", 19 + i % 12, "1", day) for i in range(n)]
    return spark.createDataFrame(data, "order_detail_id string, order_id string, order_status string, "
                                 "create_time string, user_id string, sku_id string, sku_name string, "
                                 "sku_price decimal(18,2), user_gender string, user_age int, user_level string, dt date")


def test_keyword_matching_needs_every_token(spark):
    words = spark.createDataFrame([("手机",)], "word string")
    s = _sales_rows(spark, 1, name="小米Play 手机 4GB+64GB")
    totals = [search.search_total(s, words, "2024-06-07", k).first()[0] for k in ("手机小米", "小米 电视", "", None)]
    assert totals == [1, 0, 0, 0]


def test_pages_split_the_hits_without_overlap(spark):
    words = spark.createDataFrame([], "word string")
    s = _sales_rows(spark, 12)
    pages = [search.search_page(s, words, "2024-06-07", "手机", p, 5).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [5, 5, 2, 0]
    ids = [r.order_detail_id for p in pages for r in p]
    assert len(set(ids)) == 12 and [r.rank for p in pages for r in p] == list(range(1, 13))
    hits = search.keyword_search_hits(s, words, "2024-06-07", "手机").orderBy("rank").collect()
    assert [r.order_detail_id for r in hits] == ids
    with pytest.raises(ValueError):
        search.search_page(s, words, "2024-06-07", "手机", 0, 5)


def test_age_bands_always_have_three_rows(spark):
    s = _sales_rows(spark, 0).unionByName(
        spark.createDataFrame([(a,) for a in (19, 20, 29, 30, None)], "user_age int"), allowMissingColumns=True)
    got = {r.name: r.value for r in search.age_band_distribution(s).collect()}
    assert list(got.values()) == [1, 2, 1]
    empty = {r.name: r.value for r in search.age_band_distribution(_sales_rows(spark, 0)).collect()}
    assert list(empty.values()) == [0, 0, 0]


def test_an_empty_day_serves_zeros(spark):
    p = posts(spark, [(1, 10, launch("m"))])
    dau = activity.first_launch_per_device(ingest.launch_logs(p))
    facts = orders.order_facts(orders.order_images(entries(spark, [(1, 0, "order_info", [order("1")])])))
    assert activity.dau_total(dau, "2030-01-01").first().dau == 0
    assert [r.dau for r in activity.dau_hourly_filled(dau, "2030-01-01").collect()] == [0] * 24
    assert [float(r.value) for r in serving.realtime_totals(dau, facts, "2030-01-01").collect()] == [0.0, 0.0, 0.0]
    m = serving.hourly_series_map("dau", "2030-01-01", dau=dau).first()
    assert m.today == {} and m.yesterday == {}
    with pytest.raises(ValueError):
        serving.hourly_series_map("new_mid", "2030-01-01", dau=dau)


def test_search_report_holds_total_facets_and_one_page(spark):
    words = spark.createDataFrame([], "word string")
    s = _sales_rows(spark, 12)
    r = search.sale_search_report(s, words, "2024-06-07", "手机", 3, 5).first()
    assert r.total == 12 and len(r.detail) == 2
    assert [st.title for st in r.stats] == [search.GENDER_TITLE, search.AGE_TITLE]
    assert [(o.name, o.value) for o in r.stats[0].options] == [("男", 12)]
    assert sum(o.value for o in r.stats[1].options) == 12


# Made-up log bodies: what each must become once stamped, or None where it is no JSON object.
BODIES = [
    ('{"mid":"a"}', {"mid": "a"}), ("{}", {}), (' { "mid" : "a" } ', {"mid": "a"}),
    ('{"mid":"a","mid":"b"}', {"mid": "b"}), ('{"ext":{"k":1,"k":2}}', {"ext": {"k": 2}}),
    ('{"ext":{"k":1,"k":2},"ts":5}', {"ext": {"k": 2}}), ('{"ts":1,"mid":"a","ts":2}', {"mid": "a"}),
    ('{"n":123456789012345678901234567890123456789012345}', {"n": 123456789012345678901234567890123456789012345}),
    ('{"a":[1,{"ts":3}],"b":null}', {"a": [1, {"ts": 3}], "b": None}),
    ('{"mid":"a"} junk', None), ('{"mid":"a"}{"mid":"b"}', None), ('{"a":1},{"b":2}', None), ('{"a":1},"b":{"c":2}', None),
    ("{'mid':'a'}", None), ('{"mid":"a"', None), ("[1]", None), ('"text"', None), ("7", None), ("null", None), ("", None),
]


def test_exactly_the_bodies_that_are_json_objects_are_stamped(spark):
    accept_repeated_members(spark)
    p = posts(spark, [(i, 0, body) for i, (body, _) in enumerate(BODIES)])
    stamped = {r.post_id: json.loads(r.value) for r in ingest.ingest_logs(p).collect()}
    ms = int(T0.timestamp() * 1000)
    assert stamped == {i: {**want, "ts": ms} for i, (_, want) in enumerate(BODIES) if want is not None}
    assert {r.post_id for r in ingest.quarantine_logs(p).collect()} == {i for i, (_, w) in enumerate(BODIES) if w is None}


def test_a_number_or_date_followed_by_a_newline_is_refused(spark):
    row = spark.createDataFrame([("12.5\n", "7\n")], "a string, b string").select(
        plain_decimal(F.col("a")).alias("a"), whole_number(F.col("b")).alias("b")).first()
    assert row.a is None and row.b is None


def test_pages_continue_the_ranking(spark):
    words = spark.createDataFrame([], "word string")
    s = _sales_rows(spark, 12)
    pages = [search.search_page(s, words, "2024-06-07", "手机", p, 5).orderBy("rank").collect() for p in (2, 3)]
    assert [[r.rank for r in p] for p in pages] == [[6, 7, 8, 9, 10], [11, 12]]


@pytest.mark.parametrize("body, stamped", [
    # Made-up bodies: line breaks between members, numbers no double can hold, repeated and odd names.
    ('{"a":1,\n"b":\r\n{"c":\n2}}', '{"ts":1704067200000,"a":1, "b":  {"c": 2}}'),
    ('{"ts":5,"n":1e400,"long":12345678901234567890.123456789012345678901234567890}',
     '{"long":12345678901234567890.123456789012345678901234567890,"n":1e400,"ts":1704067200000}'),
    ('{"n":"1","n":2.50,"ts":null,"s":"q\\"#5\\n","t":"#7","u":"8,-9\\\\","x":null,"y":{"ts":[-1.0,true]}}',
     '{"n":2.50,"s":"q\\"#5\\n","t":"#7","u":"8,-9\\\\","x":null,"y":{"ts":[-1.0,true]},"ts":1704067200000}'),
    ('{"ts":1}', '{"ts":1704067200000}'),
])
def test_a_stamped_log_is_one_line_with_its_values_unchanged(spark, body, stamped):
    assert [r.value for r in ingest.ingest_logs(posts(spark, [(1, 0, body)])).collect()] == [stamped]
