"""Table versions: published sets, readers during a clean-up, merged companies and
refreshes of changed dates. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import company_merge as M
from barlake.plans import loads as L
from barlake.session import new_run_dir
from barlake.sources import landing, warehouse as W
from tests.conftest import assert_same_rows, rows_of_spark

DAY = dt.date(2026, 2, 3)
EARLY, LATE = dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 11)


def prices(spark, *rows):
    """Fact rows from (key, minute, open, written[, day])."""
    full = []
    for key, minute, opened, written, *day in rows:
        date = day[0] if day else DAY
        time = dt.datetime.combine(date, dt.time(10, minute))
        full.append((key, time, *[Decimal(opened)] * 4, 5, Decimal(0), Decimal(0), written, date))
    return spark.createDataFrame(full, schemas.FACT_PRICE_INTRADAY)


def companies(spark, *rows):
    """Dimension rows from (key, symbol, city, written)."""
    full = [(key, symbol, f"name {key}", None, city, *[None] * 7, written) for key, symbol, city, written in rows]
    return spark.createDataFrame(full, schemas.DIM_COMPANY)


def test_a_reader_keeps_its_version_through_a_clean_up(spark):
    root = new_run_dir(spark, "w")
    for city in ("oslo", "rome", "bern"):
        W.write_table(companies(spark, (1, "abc", city, EARLY)), root, L.DIM)
        if city == "rome":
            W.publish(spark, root, [L.DIM])
            opened = W.reading(spark, root, L.DIM)
            read = opened.__enter__()
    W.write_table(companies(spark, (1, "abc", "lima", EARLY), (2, "b", "lima", EARLY)), root, L.DIM)
    W.remove_superseded(spark, root, [L.DIM])
    # The second version is published and being read; the first and third are gone.
    assert W.stored_rows(spark, root, L.DIM) == 3
    assert [r["city"] for r in read(L.DIM).collect()] == ["rome"]
    W.publish(spark, root, [L.DIM])
    W.remove_superseded(spark, root, [L.DIM])
    assert [r["city"] for r in read(L.DIM).collect()] == ["rome"]
    opened.__exit__(None, None, None)
    W.remove_superseded(spark, root, [L.DIM])
    assert W.stored_rows(spark, root, L.DIM) == 2 == W.read_table(spark, root, L.DIM).count()


def test_clean_up_of_partitions_and_of_foreign_versions(spark, monkeypatch):
    root, other = new_run_dir(spark, "w"), dt.date(2026, 2, 4)
    W.write_table(prices(spark, (1, 0, 5, EARLY), (1, 0, 6, EARLY, other)), root, L.PRICES)
    W.write_table(prices(spark, (1, 0, 7, LATE)), root, L.PRICES)
    before = sorted(W.read_table(spark, root, L.PRICES).collect())
    written = set(W._written)
    monkeypatch.setattr(W, "_written", set())
    W.remove_superseded(spark, root, [L.PRICES])
    assert W.stored_rows(spark, root, L.PRICES) == 3
    monkeypatch.setattr(W, "_written", written)
    W.remove_superseded(spark, root, [L.PRICES])
    assert W.stored_rows(spark, root, L.PRICES) == 2
    assert sorted(W.read_table(spark, root, L.PRICES).collect()) == before


def test_duplicate_companies_become_one(spark):
    root = new_run_dir(spark, "w")
    W.write_table(companies(spark, (4, "abc ", "old", EARLY), (7, "abc", "new", LATE), (5, "a bc", "x", EARLY), (6, " solo", "y", EARLY)), root, L.DIM)
    other = dt.date(2026, 2, 4)
    W.write_table(prices(spark, (4, 0, 1, EARLY), (7, 0, 2, LATE), (7, 5, 3, EARLY), (4, 9, 4, EARLY), (5, 0, 9, EARLY), (5, 0, 8, EARLY, other)), root, L.PRICES)
    cash = "cash_flow_sk long, stock_sk long, fiscal_date date, stock_symbol string, A decimal(24,2), B decimal(24,2), inserted_at timestamp_ntz"
    q1, q2 = dt.date(2025, 3, 31), dt.date(2025, 6, 30)
    one = lambda key, day, symbol, a, b, at: (key * 10**8 + int(f"{day:%Y%m%d}"), key, day, symbol, a and Decimal(a), b and Decimal(b), at)
    W.write_table(spark.createDataFrame([one(4, q1, "abc ", 1, 2, EARLY), one(7, q1, "abc", 3, None, LATE), one(7, q2, "abc", 5, None, LATE), one(6, q1, " solo", 7, 7, EARLY)], cash), root, L.CASH)

    got = {r["ticker"]: tuple(r)[1:] for r in M.merge_duplicate_companies(spark, root, LATE).collect()}
    assert got == {"ABC": (4, 2, 3, 2), "A BC": (5, 1, 2, 0), "SOLO": (6, 1, 0, 1)}
    dim = {r["stock_sk"]: (r["stock_symbol"], r["city"]) for r in W.read_table(spark, root, L.DIM).collect()}
    assert dim == {4: ("abc", "new"), 5: ("a bc", "x"), 6: ("solo", "y")}
    fact = sorted((r["stock_sk"], r["trade_date"], r["price_time"].minute, int(r["open_price"])) for r in W.read_table(spark, root, L.PRICES).collect())
    assert fact == [(4, DAY, 0, 2), (4, DAY, 5, 3), (4, DAY, 9, 4), (5, DAY, 0, 9), (5, other, 0, 8)]
    assert W.changed_partitions(spark, root, L.PRICES, since=1) == [str(DAY)]
    amounts = sorted(tuple(r)[:6] for r in W.read_table(spark, root, L.CASH).collect())
    assert amounts == [one(4, q1, "abc", 3, 2, None)[:6], one(4, q2, "abc", 5, None, None)[:6], one(6, q1, "solo", 7, 7, None)[:6]]
    assert [tuple(r)[:2] for r in W.read_table(spark, root, M.KEY_MAP).collect()] == [(7, 4)]

    versions = {name: W.newest_version(spark, root, name) for name in (L.DIM, L.PRICES, L.CASH, M.KEY_MAP)}
    assert {r["ticker"]: r["merged_rows"] for r in M.merge_duplicate_companies(spark, root, LATE).collect()} == dict.fromkeys(got, 1)
    assert versions == {name: W.newest_version(spark, root, name) for name in versions}
    # A smaller key turns up later: what pointed to the earlier survivor follows.
    W.write_table(W.read_table(spark, root, L.DIM).unionByName(companies(spark, (2, "ABC", "z", EARLY))), root, L.DIM)
    M.merge_duplicate_companies(spark, root, LATE)
    assert sorted(tuple(r)[:2] for r in W.read_table(spark, root, M.KEY_MAP).collect()) == [(4, 2), (7, 2)]


def test_refresh_recomputes_only_dates_that_a_load_wrote(spark, sf_dir):
    root = new_run_dir(spark, "w")
    bars, dim = landing.read_intraday_bars(spark, sf_dir), landing.read_dim_company(spark, sf_dir)
    L.current_dim(spark, root, dim)
    late = F.to_date("bar_time") == dt.date(2026, 2, 12)
    L.load_prices(spark, bars.filter(~late), dim, root, EARLY)
    stored = L.build_stats(spark, root)
    # A mark in the stored rows shows which of them are taken over as they are.
    W.write_table(stored.withColumn("avg_open", F.lit(0).cast("decimal(22,10)")), root, L.SNAPSHOT)
    L.refresh_changed_stats(spark, root)
    assert W.newest_version(spark, root, L.SNAPSHOT) == 2
    L.load_prices(spark, bars.filter(late), dim, root, LATE)
    found = L.refresh_changed_stats(spark, root)
    fresh = found.filter("avg_open <> 0 OR avg_open IS NULL")
    assert {r[0] for r in fresh.select(F.substring("price_hour", 1, 10)).distinct().collect()} == {"2026-02-12"}
    columns = found.drop("avg_open").columns
    before = rows_of_spark(found, columns)
    assert_same_rows(before, rows_of_spark(L.refresh_stats(spark, root), columns), 3)
