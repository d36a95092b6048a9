"""Reshaping landed data: melt wide panels, rename columns, pivot statements."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import missing
from barlake.schemas import PANEL_METRICS

_PANEL_COLUMN = re.compile(
    r"^(" + "|".join(sorted(PANEL_METRICS, key=len, reverse=True)) + r")_(.+)$"
)


def panel_columns(columns: list[str]) -> dict[str, dict[str, str]]:
    """Map each ticker of a wide panel to its ``metric -> column`` names."""
    tickers: dict[str, dict[str, str]] = {}
    for name in columns:
        m = _PANEL_COLUMN.match(name)
        if m:
            tickers.setdefault(m.group(2), {})[m.group(1)] = name
    return tickers


def metric_panel(wide: DataFrame, metric: str = "open_price") -> DataFrame:
    """One metric as a time x ticker table: bar_time, one column per ticker."""
    tickers = panel_columns(wide.columns)
    cols = [
        F.col(by_metric[metric]).alias(ticker.upper())
        for ticker, by_metric in sorted(tickers.items())
        if metric in by_metric
    ]
    if not cols:
        raise ValueError(f"no {metric}_<ticker> columns in the panel")
    return wide.select("bar_time", *cols)


def melt_prices(wide: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Turn wide panel rows into one row per (bar_time, ticker).

    Every ticker with at least one ``<metric>_<ticker>`` column yields a row per
    panel row, carrying the seven metrics (a metric without a column, or NaN,
    is NULL) plus bar_time and _seq. With ``drop_empty`` a pair whose metrics
    are all missing yields nothing. The unpivot is one generator over an array
    of structs, so it runs inside the scan's stage with no shuffle.
    """
    tickers = panel_columns(wide.columns)
    if not tickers:
        raise ValueError(
            "expected wide panel columns named <metric>_<ticker>, found none"
        )

    def value(by_metric: dict[str, str], metric: str) -> Column:
        if metric not in by_metric:
            return F.lit(None).cast("double")
        c = F.col(by_metric[metric])
        return F.when(~F.isnan(c), c)

    pairs = [
        F.struct(
            F.lit(ticker.upper()).alias("ticker"),
            *[value(by_metric, m).alias(m) for m in PANEL_METRICS],
        )
        for ticker, by_metric in sorted(tickers.items())
    ]
    seq = F.col("_seq") if "_seq" in wide.columns else F.lit(None).cast("long")
    long = wide.select("bar_time", seq.alias("_seq"), F.inline(F.array(*pairs)))
    if drop_empty:
        long = long.filter(~F.expr(" AND ".join(f"{m} IS NULL" for m in PANEL_METRICS)))
    return long.select("bar_time", "ticker", *PANEL_METRICS, "_seq")


def normalize_columns(df: DataFrame, upper_case: bool = False) -> DataFrame:
    """Rename columns: case-fold and replace every space with '_'.

    Two names that become equal are an error rather than a silent clash.
    """
    def fold(name: str) -> str:
        name = name.upper() if upper_case else name.lower()
        return name.replace(" ", "_")

    names = [fold(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def line_item_column(label: Column) -> Column:
    """Column name of a statement line item: upper case, spaces to '_'."""
    return F.regexp_replace(F.upper(label), " ", "_")


def all_missing(*cols: str) -> Column:
    """True when every named double column is NULL or NaN."""
    cond = None
    for c in cols:
        m = missing(c)
        cond = m if cond is None else cond & m
    return cond
