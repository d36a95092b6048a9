"""Accounts of price loads, restated and streamed cash flows, and values that the
cash-flow fact cannot hold. Values outside the test tables are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import quality as Q
from barlake.plans import duckdb_sql as SQL
from barlake.plans import loads as L
from barlake.plans import reports
from barlake.session import new_run_dir
from barlake.sources import landing
from barlake.sources.warehouse import read_table
from barlake.streaming import upserts as U
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark

NOW = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize(
    "job, sql, keys",
    [(L.price_load_balance_job, SQL.PRICE_LOAD_BALANCE_SQL, 1), (reports.cash_flow_restatements_report, SQL.CASH_FLOW_RESTATEMENTS_SQL, 3)],
)
def test_job_equals_its_sql(spark, sf_dir, job, sql, keys):
    expected, got = duck(sf_dir, sql), job(spark, sf_dir)
    assert len(expected) > 0 and set(got.columns) == set(expected.columns)
    columns = list(expected.columns)
    assert_same_rows(rows_of_spark(got, columns), rows_of_pandas(expected, columns), keys)


def test_every_bar_has_one_outcome_and_a_loss_is_reported(spark, sf_dir):
    bars, dim = landing.read_intraday_bars(spark, sf_dir), landing.read_dim_company(spark, sf_dir)
    fact = L.load_prices(spark, bars, dim, new_run_dir(spark, "w"), NOW)
    balance = Q.price_load_balance(bars, dim, fact)
    assert balance.filter("copies + unknown_ticker + empty + superseded + written <> landed_rows").isEmpty()
    assert balance.agg(F.sum("landed_rows")).first()[0] == bars.count()
    assert Q.unbalanced_dates(balance).isEmpty()
    lost = fact.orderBy("trade_date", "stock_sk", "price_time").first()
    short = fact.filter((F.col("stock_sk") != lost["stock_sk"]) | (F.col("price_time") != lost["price_time"]))
    found = Q.unbalanced_dates(Q.price_load_balance(bars, dim, short)).collect()
    assert [(r["trade_date"], r["expected_rows"] - r["fact_rows"]) for r in found] == [(lost["trade_date"], 1)]


def test_statements_streamed_in_any_order_equal_one_load(spark, sf_dir):
    expected = duck(sf_dir, SQL.CASH_FLOW_AMOUNTS_SQL)
    columns = list(expected.columns)
    statements, dim = landing.read_cash_flow_statements(spark, sf_dir), landing.read_dim_company(spark, sf_dir)
    cuts = [int(x) for x in statements.approxQuantile("_seq", [0.4, 0.7], 0.001)]
    source, root, checkpoint = (new_run_dir(spark, x) for x in ("landing", "w", "checkpoint"))
    first = None
    # The latest arrivals land first, and the stream starts again for each part.
    for i, part in enumerate(reversed(L.seq_batches(statements, cuts))):
        part.write.parquet(f"{source}/p{i}")
        got = U.stream_cash_flow_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint, files_per_batch=None)
        first = first or {tuple(r[:3]): r["inserted_at"] for r in got.collect()}
    assert_same_rows(rows_of_spark(got, columns), rows_of_pandas(expected, columns), 3)
    written = {tuple(r[:2]): r["inserted_at"] for r in got.collect()}
    assert all(written[cell[:2]] == at for cell, at in first.items() if cell[:2] in written)
    assert read_table(spark, root, L.CASH).groupBy("stock_sk", "fiscal_date").count().filter("count > 1").isEmpty()


def test_values_the_fact_cannot_hold_are_rejected_alone(spark):
    rows = [
        ("ABC", "Free Cash Flow", {"2025-03-31": 5.0, "2025-06-30": 7.0}, 1),
        ("ABC", "Free Cash Flow", {"2025-03-31": 1e25, "2025-06-30": float("inf"), "soon": 1.0}, 2),
        ("ABC", None, {"2025-03-31": 5.0}, 3),
        ("ABC", "Other", None, 4),
    ]
    company = [(1, "abc", *[None] * 10, NOW)]
    root = new_run_dir(spark, "w")
    dim = spark.createDataFrame(company, schemas.DIM_COMPANY)
    for _ in range(2):
        fact = L.load_cash_flows(spark, spark.createDataFrame(rows, schemas.CASH_FLOW_STATEMENTS), dim, root, NOW)
        got = {r["fiscal_date"].month: r["FREE_CASH_FLOW"] for r in fact.collect()}
        assert got == {3: Decimal(5), 6: None}
        rejected = read_table(spark, root, "rejected_cash_flow_cells").collect()
        assert sorted((r["_seq"], r["reason"]) for r in rejected) == [(2, "no_date"), (2, "out_of_range"), (3, "no_label")]
