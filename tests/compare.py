"""Row normalisation so Spark and DuckDB results compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=rows_key)


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    if actual == expected:
        return
    a, e = set(actual), set(expected)
    only_a = [r for r in actual if r not in e][:5]
    only_e = [r for r in expected if r not in a][:5]
    raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
                         f"only in result: {only_a}\nonly in expected: {only_e}")
