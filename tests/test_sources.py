"""Scans and reshapes of the landed feeds against plain pandas over the same
files: the watchlist bar scan, one metric of the panels, and statements
turned into rows of fiscal dates."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from barlake.operators.reshape import metric_panel
from barlake.plans import reports
from barlake.sources import landing


def _pdf(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v)


def test_scan_price_bars_keeps_watchlist_bars_of_the_latest_day(spark, sf_dir):
    symbols = reports.watchlist_symbols(spark, sf_dir)
    out = reports.scan_price_bars_report(spark, sf_dir)
    bars = _pdf(sf_dir, "intraday_bars")
    keys = {s.strip().upper() for s in symbols}
    mine = bars[bars["ticker"].fillna("").str.strip().str.upper().isin(keys)]
    day = mine["bar_time"].dt.normalize().max()
    want = mine[mine["bar_time"].dt.normalize() == day]
    assert out.columns == list(bars.columns)
    got = sorted((r.ticker, r.bar_time, r._seq) for r in out.collect())
    exp = sorted((t, b.to_pydatetime(), int(s)) for t, b, s in zip(want["ticker"], want["bar_time"], want["_seq"]))
    assert got == exp and got


def test_scan_price_bars_on_a_given_day_and_unknown_symbols(spark, sf_dir):
    bars = landing.read_intraday_bars(spark, sf_dir)
    first = bars.agg({"bar_time": "min"}).collect()[0][0].date()
    out = landing.scan_price_bars(bars, ["  no-such-symbol "], first)
    assert out.count() == 0


def _order(row):
    return tuple((0, 0.0) if v is None else (1, v) for v in row)


def test_metric_panel_matches_the_panel_columns(spark, sf_dir):
    panels = landing.read_watchlist_panels(spark, sf_dir)
    out = metric_panel(panels, "open_price")
    pdf = _pdf(sf_dir, "watchlist_panels")
    cols = sorted(c for c in pdf.columns if c.startswith("open_price_"))
    assert out.columns == ["bar_time", *[c.removeprefix("open_price_").upper() for c in cols]]
    got = sorted((tuple(_num(v) if i else v for i, v in enumerate(r)) for r in out.collect()), key=_order)
    exp = sorted(
        (
            tuple([b.to_pydatetime(), *[_num(x) for x in rest]])
            for b, *rest in pdf[["bar_time", *cols]].itertuples(index=False, name=None)
        ),
        key=_order,
    )
    assert got == exp


def test_normalize_columns_renames_only(spark):
    from barlake.operators.reshape import normalize_columns

    df = spark.createDataFrame([(1.5, float("nan"), "x")], "`Open Price` double, `close price` double, Ticker string")
    out = normalize_columns(df)
    assert out.columns == ["open_price", "close_price", "ticker"]
    row = out.collect()[0]
    assert row.open_price == 1.5 and math.isnan(row.close_price) and row.ticker == "x"
    assert normalize_columns(df, upper_case=True).columns == ["OPEN_PRICE", "CLOSE_PRICE", "TICKER"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_day_of_scanned_bars_reaches_the_files(spark, sf_dir, capsys):
    bars = spark.read.parquet(f"{sf_dir}/intraday_bars.parquet")
    day = dt.date(2026, 2, 10)
    found = landing.scan_price_bars(bars, ["QVRA"], day)
    found.explain("formatted")
    assert "GreaterThanOrEqual(bar_time,2026-02-10" in capsys.readouterr().out
    expected = bars.filter((F.upper(F.trim("ticker")) == "QVRA") & (F.to_date("bar_time") == F.lit(day)))
    assert found.count() == expected.count() > 0
