"""Shared fixtures: one local Spark session, the test table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = [
    "products", "quotes", "rfq_inbox", "generations", "approvals", "audit_events", "spans",
    "landed_files", "manifest_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from quotelens.session import build_session

    session = build_session("local[4]", "quotelens-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotelens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False) -> int:
    """Compare a Spark result with DuckDB SQL over the same folder; returns the row count."""
    con = duck(base_dir)
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e), f"row {i}: spark={a} duckdb={e}"
    return len(actual)


def assert_frames_close(actual_df, expected_df) -> int:
    """Compare two Spark results as multisets of rows, doubles within a relative 1e-9."""
    assert actual_df.columns == expected_df.columns, (actual_df.columns, expected_df.columns)
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_df.collect()), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_df.collect()), key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e), f"row {i}: {a} != {e}"
    return len(actual)
