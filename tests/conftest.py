"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from emporia.session import build_session
from emporia.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("emporia-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="emporia-test-"))
    yield session


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``base_dir``."""
    if base_dir not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
        _duck_cache[base_dir] = con
    return _duck_cache[base_dir]
