"""The panel load against the long-bar SQL over independently melted panels,
the whole warehouse load's counts and rerun law, and the profile history
against a plain pandas version."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from barlake.plans import duckdb_sql as SQL
from barlake.plans import loads as L
from barlake.plans.common import DEFAULT_NOW
from barlake.schemas import BAR_METRICS, COMPANY_ATTRIBUTES, PANEL_METRICS, PROFILE_FIELDS
from barlake.session import new_run_dir
from barlake.sources import landing
from barlake.sources.warehouse import read_table
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark


def _pdf(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_panel_load_matches_long_load_sql_over_melted_panels(spark, sf_dir, tmp_path):
    panels = _pdf(sf_dir, "watchlist_panels")
    tickers = sorted({c[len(m) + 1:] for c in panels.columns for m in PANEL_METRICS if c.startswith(m + "_")})
    melted = []
    for row in panels.to_dict("records"):
        for t in tickers:
            vals = [row.get(f"{m}_{t}") for m in BAR_METRICS]
            vals = [float("nan") if v is None else v for v in vals]
            if all(_missing(v) for v in vals):
                continue
            melted.append({"bar_time": row["bar_time"], "ticker": t, **dict(zip(BAR_METRICS, vals)), "_seq": row["_seq"]})
    pd.DataFrame(melted).to_parquet(tmp_path / "intraday_bars.parquet")
    _pdf(sf_dir, "dim_company").to_parquet(tmp_path / "dim_company.parquet")
    expected = duck(str(tmp_path), SQL.PRICE_FACT_SQL)

    out = L.load_panel_prices(
        spark, landing.read_watchlist_panels(spark, sf_dir), landing.read_dim_company(spark, sf_dir),
        new_run_dir(spark, "w"), DEFAULT_NOW,
    )
    cols = [c for c in out.columns if c != "inserted_at"]
    assert len(expected) > 0
    assert_same_rows(rows_of_spark(out, cols), rows_of_pandas(expected, cols), 2)


def test_panel_load_needs_panel_columns(spark, sf_dir):
    bars = landing.read_intraday_bars(spark, sf_dir)
    with pytest.raises(ValueError):
        L.load_panel_prices(spark, bars, landing.read_dim_company(spark, sf_dir), new_run_dir(spark, "w"), DEFAULT_NOW)


def test_warehouse_load_counts_and_rerun(spark, sf_dir):
    root = new_run_dir(spark, "w")
    first = {r.table_name: r.row_count for r in L.load_warehouse(spark, sf_dir, root).counts.collect()}
    assert set(first) == {L.DIM, L.CASH, L.PRICES}
    for name, n in first.items():
        assert read_table(spark, root, name).count() == n
    again = {r.table_name: r.row_count for r in L.load_warehouse(spark, sf_dir, root).counts.collect()}
    assert again == first
    # Bars of companies that only the profiles introduce are kept: the fact
    # holds at least what a load against the landed dimension alone holds.
    alone = L.load_prices(
        spark, landing.read_intraday_bars(spark, sf_dir), landing.read_dim_company(spark, sf_dir),
        new_run_dir(spark, "w"), DEFAULT_NOW,
    ).count()
    assert first[L.PRICES] >= alone


def _clean(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    v = str(v).lower()
    return v or None


def _text(row):
    return tuple("" if v is None else str(v) for v in row)


def test_company_history_matches_pandas(spark, sf_dir):
    out = L.company_history_job(spark, sf_dir)
    got = sorted(
        ((r.stock_symbol, r.valid_from_seq, r.valid_to_seq, r.is_current, *[r[a] for a in COMPANY_ATTRIBUTES])
         for r in out.collect()),
        key=_text,
    )
    pdf = _pdf(sf_dir, "company_profiles")
    want = []
    by_symbol: dict[str, list] = {}
    for row in pdf.to_dict("records"):
        symbol = _clean(row["stock_symbol"])
        if symbol is None:
            continue
        attrs = tuple(_clean(row[f]) for f in PROFILE_FIELDS)
        by_symbol.setdefault(symbol, []).append((int(row["_seq"]), attrs))
    for symbol, rows in by_symbol.items():
        rows = sorted(set(rows), key=lambda r: r[0])
        starts = [rows[0]] + [cur for prev, cur in zip(rows, rows[1:]) if cur[1] != prev[1]]
        for i, (seq, attrs) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.append((symbol, seq, nxt, nxt is None, *attrs))
    assert got == sorted(want, key=_text)


def _round_second(ts):
    return (ts + pd.Timedelta(microseconds=500_000)).floor("s")


def _latest(rows):
    best = {}
    for key, seq, op, cl in rows:
        if key not in best or seq > best[key][0]:
            best[key] = (seq, op, cl)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _val(v):
    return None if _missing(v) else float(v)


def test_panel_long_reconciliation_matches_pandas(spark, sf_dir):
    from barlake.plans import reports

    out = reports.panel_long_reconciliation_report(spark, sf_dir).collect()
    panels = _pdf(sf_dir, "watchlist_panels")
    tickers = sorted({c[len(m) + 1:] for c in panels.columns for m in PANEL_METRICS if c.startswith(m + "_")})
    panel_rows = []
    for row in panels.to_dict("records"):
        for t in tickers:
            vals = [row.get(f"{m}_{t}") for m in BAR_METRICS]
            if all(_missing(v) for v in vals):
                continue
            key = (t.upper(), _round_second(row["bar_time"]).to_pydatetime())
            panel_rows.append((key, row["_seq"], _val(row.get(f"open_price_{t}")), _val(row.get(f"close_price_{t}"))))
    bars = _pdf(sf_dir, "intraday_bars")
    wanted = {t.upper() for t in tickers}
    long_rows = []
    for row in bars.to_dict("records"):
        if row["ticker"] is None:
            continue
        t = row["ticker"].strip().upper()
        if t not in wanted or all(_missing(row[m]) for m in BAR_METRICS):
            continue
        key = (t, _round_second(row["bar_time"]).to_pydatetime())
        long_rows.append((key, row["_seq"], _val(row["open_price"]), _val(row["close_price"])))
    panel, long = _latest(panel_rows), _latest(long_rows)
    want = []
    for key in set(panel) | set(long):
        p, q = panel.get(key), long.get(key)
        if q is None:
            want.append((*key, "panel_only", p[0], None, p[1], None))
        elif p is None:
            want.append((*key, "long_only", None, q[0], None, q[1]))
        elif p != q:
            want.append((*key, "differs", p[0], q[0], p[1], q[1]))
    got = [(r.ticker, r.price_time, r.status, r.panel_open, r.long_open, r.panel_close, r.long_close) for r in out]
    assert sorted(got, key=_text) == sorted(want, key=_text)
