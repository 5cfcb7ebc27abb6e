"""Search jobs over whole tables (all rows are made up for the tests)."""

from __future__ import annotations

import pytest

from emporia.plans import sales, search
from emporia.session import new_run_dir
from emporia.sources.tables import stored_table_ready
from tests.builders import T0, entries, line, order, users


@pytest.mark.parametrize("job, total", [
    (lambda spark, base: search.sale_search_report(spark, base, T0.date(), "小米"), 2),
    (lambda spark, base: search.search_page(spark, base, T0.date(), "小米"), 2),
    (search.search_requests_answer, 2),
])
def test_searches_pair_the_change_feed_once_and_store_the_sales(spark, job, total):
    base = new_run_dir(spark, "made-up", "search")
    entries(spark, [(1, 0, "order_info", [order("1")]), (2, 5, "order_detail", [line("1", "1"), line("2", "1")])]) \
        .write.parquet(f"{base}/binlog_entries.parquet")
    users(spark, [(1, "F", None)]).write.parquet(f"{base}/user_info.parquet")
    spark.createDataFrame([("小米", T0)], "word string, added_at timestamp").write.parquet(f"{base}/search_dictionary.parquet")
    spark.createDataFrame([(1, "2024-01-01", "小米", 1, 10, T0)], "request_id bigint, date string, keyword string, "
                          "startpage int, size int, asked_at timestamp").write.parquet(f"{base}/search_requests.parquet")
    found = job(spark, base).collect()
    assert (found[0]["total"] if "total" in found[0] else len(found)) == total
    assert stored_table_ready(spark, f"{sales.sale_table_path(spark, base)}/table")
