"""Return correlation against DuckDB, and clusters against union-find."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from barlake.plans import duckdb_sql as SQL
from barlake.plans import reports
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark


def test_return_correlation_matches_duckdb(spark, sf_dir):
    df = reports.return_correlation_report(spark, sf_dir)
    expected = duck(sf_dir, SQL.RETURN_CORRELATION_SQL)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_pandas(expected, cols), 2, 1e-9)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}
