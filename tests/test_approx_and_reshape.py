"""Approximate statistics within their error bounds, and the panel melt,
profile scan and surrogate keys against plain pandas over the same files."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd
from barlake.operators.bars import volume_quantiles_approx
from barlake.operators.quality import distinct_tickers_daily_approx
from barlake.operators.reshape import melt_prices
from barlake.operators.stats import hourly_stats_approx
from barlake.plans import reports
from barlake.plans.common import landed_fact
from barlake.schemas import PANEL_METRICS
from barlake.sources import landing


def _pdf(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _within_rank(values, v, p, accuracy):
    """v is one of ``values`` and its rank is within the summary's error of p."""
    n = len(values)
    less = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    eps = 1.0 / accuracy + 1.0 / n
    return v in values and less / n - eps <= p <= at_most / n + eps


def test_hourly_stats_approx_percentiles_within_rank_error(spark, sf_dir):
    fact = landed_fact(spark, sf_dir)
    dim = landing.read_dim_company(spark, sf_dir)
    out = hourly_stats_approx(fact, dim, accuracy=100).collect()
    joined = fact.join(dim.select("stock_sk", "stock_symbol", "company_name"), "stock_sk").select(
        "stock_symbol", "company_name", "price_time", "open_price"
    )
    groups = defaultdict(list)
    for r in joined.collect():
        if r.open_price is not None:
            groups[(r.stock_symbol, r.company_name, r.price_time.strftime("%Y-%m-%d %H:00"))].append(float(r.open_price))
    assert len(out) == len({k for k in groups} | {(r.stock_symbol, r.company_name, r.price_hour) for r in out})
    for r in out:
        values = groups.get((r.stock_symbol, r.company_name, r.price_hour))
        if not values:
            assert r.open_price_p5 is None and r.open_price_p95 is None
            continue
        assert math.isclose(float(r.avg_open), sum(values) / len(values), rel_tol=1e-9)
        assert _within_rank(values, float(r.open_price_p5), 0.05, 100)
        assert _within_rank(values, float(r.open_price_p95), 0.95, 100)


def test_volume_quantiles_within_rank_error(spark, sf_dir):
    fact = landed_fact(spark, sf_dir)
    out = volume_quantiles_approx(fact, accuracy=50).collect()
    groups = defaultdict(list)
    for r in fact.select("stock_sk", "volume").collect():
        if r.volume is not None:
            groups[r.stock_sk].append(r.volume)
    assert {r.stock_sk for r in out} == set(groups)
    for r in out:
        values = groups[r.stock_sk]
        assert r.n == len(values)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            assert _within_rank(values, v, p, 50)


def test_distinct_tickers_close_to_exact(spark, sf_dir):
    bars = landing.read_intraday_bars(spark, sf_dir)
    out = {r.trade_date: r for r in distinct_tickers_daily_approx(bars).collect()}
    pdf = _pdf(sf_dir, "intraday_bars")
    pdf["day"] = pdf["bar_time"].dt.date
    pdf["key"] = pdf["ticker"].str.strip().str.upper()
    exact = pdf.groupby("day").agg(rows=("key", "size"), tickers=("key", "nunique"))
    assert set(out) == set(exact.index)
    for day, row in exact.iterrows():
        assert out[day].landed_rows == row["rows"]
        assert abs(out[day].approx_tickers - row["tickers"]) <= max(1, 0.05 * row["tickers"])


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v)


def _order(row):
    return tuple((0, 0) if v is None else (1, v) for v in row)


def test_melt_matches_pandas(spark, sf_dir):
    for drop_empty in (True, False):
        out = melt_prices(landing.read_watchlist_panels(spark, sf_dir), drop_empty=drop_empty)
        got = sorted(
            (r.bar_time, r.ticker, r._seq, *[_num(r[m]) for m in PANEL_METRICS]) for r in out.collect()
        )
        pdf = _pdf(sf_dir, "watchlist_panels")
        tickers = sorted({c[len(m) + 1:] for c in pdf.columns for m in PANEL_METRICS if c.startswith(m + "_")})
        want = []
        for row in pdf.to_dict("records"):
            for t in tickers:
                vals = [_num(row.get(f"{m}_{t}")) for m in PANEL_METRICS]
                if drop_empty and all(v is None for v in vals):
                    continue
                want.append((row["bar_time"].to_pydatetime(), t.upper(), int(row["_seq"]), *vals))
        assert sorted(got, key=_order) == sorted(want, key=_order)


def test_scan_company_profiles_matches_pandas(spark, sf_dir):
    symbols = reports.watchlist_symbols(spark, sf_dir)
    out = {r.stock_symbol: r for r in reports.scan_company_profiles_report(spark, sf_dir).collect()}
    pdf = _pdf(sf_dir, "company_profiles")
    assert sorted(out) == sorted(set(symbols))
    for s in set(symbols):
        mine = pdf[pdf["stock_symbol"].str.lower() == s.lower()]
        row = out[s]
        if mine.empty:
            assert all(row[c] is None for c in row.__fields__[1:])
            continue
        best = mine.sort_values("_seq").iloc[-1]
        assert row.company_name == best["shortName"]
        assert row.sector == best["sector"]
        assert row.city == best["city"]
