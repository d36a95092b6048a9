"""Shared fixtures: one local Spark session and access to the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from barlake.session import configure


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


def duck(sf: str, sql: str):
    """Run DuckDB SQL over the landed tables of ``sf`` and return rows."""
    con = duckdb.connect()
    for name in ("intraday_bars", "dim_company", "company_profiles",
                 "cash_flow_statements", "watchlist_panels"):
        path = os.path.join(sf, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime as dt

    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of_pandas(pdf, columns):
    values = pdf[columns].astype(object).itertuples(index=False, name=None)
    return [tuple(_norm(v) for v in row) for row in values]


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) or hasattr(a, "as_tuple"):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same_rows(actual, expected, key_len, tol=1e-9):
    """Compare two row lists as multisets keyed by their first ``key_len`` values."""
    def key(r):
        return tuple("" if v is None else str(v) for v in r[:key_len])

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert key(ra) == key(re_), f"keys differ: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            assert _close(x, y, tol), f"values differ: {ra} vs {re_}"
