"""Column functions on hand-written values (names and phone numbers are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions import (mask_name, mask_phone, plain_decimal, report_dates, stamp_receive_time, tokenize,
                               user_age)
from emporia.functions.text import dictionary_pattern


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_phone_mask_hides_digits_four_to_seven_of_each_eleven_digit_run(spark):
    df = one_col(spark, ["13812345678", "138****5678", "12345", "8613812345678", None, "138-1234-5678"])
    got = [r[0] for r in df.select(mask_phone(F.col("v"))).collect()]
    assert got == ["138****5678", "138****5678", "12345", "861****345678", None, "138-1234-5678"]


def test_phone_mask_is_idempotent_and_keeps_length(spark):
    df = one_col(spark, ["13812345678", "1381234567813812345678", "+86 13812345678 / 13900001111"])
    once = df.select(mask_phone(F.col("v")).alias("m"))
    rows = once.select("m", mask_phone(F.col("m")).alias("mm"), F.length("m").alias("n")).collect()
    originals = [r[0] for r in df.collect()]
    for r, o in zip(rows, originals):
        assert r["m"] == r["mm"]
        assert r["n"] == len(o)


def test_name_mask(spark):
    df = one_col(spark, ["张三丰", "A", "", None])
    assert [r[0] for r in df.select(mask_name(F.col("v"))).collect()] == ["张**", "A**", "**", None]


def test_age_uses_whole_365_day_periods(spark):
    df = spark.createDataFrame([(dt.date(2000, 6, 6), dt.date(2020, 5, 31)), (dt.date(2000, 6, 6), dt.date(2020, 6, 1)),
                                (None, dt.date(2020, 6, 1))], "b date, d date")
    assert [r[0] for r in df.select(user_age(F.col("b"), F.col("d"))).collect()] == [19, 20, None]


def test_report_dates_cross_a_year():
    assert report_dates("2024-01-01") == (dt.date(2024, 1, 1), dt.date(2023, 12, 31))


def test_plain_decimal(spark):
    df = one_col(spark, ["12.50", "", "1,234.00", "abc", "7", None, "0.125"])
    got = [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["12.50", None, None, None, "7.00", None, "0.13"]


def test_stamp_replaces_client_ts_and_keeps_the_rest(spark):
    df = spark.createDataFrame([('{"a":7,"ts":1,"n":{"x":1}}', 5)], "body string, ms bigint")
    assert df.select(stamp_receive_time(F.col("body"), F.col("ms"))).first()[0] == '{"a":7,"n":{"x":1},"ts":5}'


def test_flat_objects_are_told_without_parsing(spark):
    from emporia.functions.parsing import is_flat_object, is_json_object

    # Made up for the test, broken ones included: text, whether it is an object, whether a flat one.
    cases = [('{}', True, True), (' {"a" : -0.5, "b":"x"}\n', True, True), ('{"a":1,"a":null}', True, True),
             ('{"a":{"b":1}}', True, False), ('{"a":"x\\"y"}', True, False), ('{"a":1}}', False, False),
             ('{"a":1},{"b":2}', False, False), ('{"a":01}', False, False), ('{"a":1,}', False, False),
             ('{"a":"x\ty"}', False, False), ("{'a':1}", False, False), ("", False, False), (None, False, False)]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = one_col(spark, [text for text, _, _ in cases]).select("v", is_json_object(F.col("v")), is_flat_object(F.col("v"))).collect()
    assert [tuple(r) for r in found] == cases


def test_stamp_of_a_flat_object_takes_names_from_names_only(spark):
    df = spark.createDataFrame([('{"b":"ts","ts":1,"a":",:x"}', 5), ('{"ts":1,"ts":2,"a":1,"a":3}', 5)], "body string, ms bigint")
    assert [r[0] for r in df.select(stamp_receive_time(F.col("body"), F.col("ms"))).collect()] == [
        '{"a":",:x","b":"ts","ts":5}', '{"a":3,"ts":5}']


def test_tokens_without_and_with_dictionary(spark):
    name = one_col(spark, ["小米Play 手机 4GB+64GB", None])
    empty = one_col(spark, [], "word string")
    got = name.select(tokenize(F.col("v"), dictionary_pattern(empty))).collect()
    assert got[0][0] == ["小", "米", "play", "手", "机", "4gb", "64gb"]
    assert got[1][0] == []
    words = one_col(spark, [" 手机 ", "4GB+64GB", "手机", ""], "word string")
    got = name.select(tokenize(F.col("v"), dictionary_pattern(words))).first()[0]
    assert got == ["小", "米", "play", "手机", "4gb+64gb"]


def test_dictionary_prefers_the_longest_word(spark):
    name = one_col(spark, ["青春版手机"])
    words = one_col(spark, ["青春", "青春版"], "word string")
    assert name.select(tokenize(F.col("v"), dictionary_pattern(words))).first()[0] == ["青春版", "手", "机"]
