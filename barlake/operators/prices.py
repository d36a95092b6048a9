"""From landed bars to the price fact: clean, resolve, round, keep the latest.

The fact's key is (stock_sk, price_time) with price_time in whole seconds, so
one stock holds at most 86,400 fact rows per trade date whatever the feed
size. Per-stock sequential work elsewhere in the package relies on that bound.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import clean_double, ntz_literal, round_to_second, ticker_key
from barlake.operators.joins import small_side
from barlake.schemas import BAR_METRICS, PRICE_DECIMAL

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "dividends", "stock_splits")

#: The largest doubles that DECIMAL(18,6) and BIGINT take.
MOST_PRICE = math.nextafter(10.0**12, 0)
MOST_VOLUME = 2.0**63

FACT_COLUMNS = (
    "stock_sk",
    "price_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
    "inserted_at",
    "trade_date",
)


def all_null(*cols: str):
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def clean_bars(bars: DataFrame) -> DataFrame:
    """Match key, whole-second time and NULL for NaN/infinity; empty bars dropped.

    Output: ticker (match key), price_time, the seven metrics, _seq.
    """
    return bars.select(
        ticker_key("ticker").alias("ticker"),
        round_to_second("bar_time").alias("price_time"),
        *[clean_double(m).alias(m) for m in BAR_METRICS],
        "_seq",
    ).filter(~all_null(*BAR_METRICS))


def fits_fact() -> Column:
    """True when every value of a bar fits its column of the fact.

    Values are compared with the columns' bounds: converting seven numbers of each
    landed bar on trial took most of a load's time."""
    fits = F.lit(True)
    for name, most in (*((c, MOST_PRICE) for c in PRICE_COLUMNS), ("volume", MOST_VOLUME)):
        # NaN and infinity are missing values, which fit.
        too_large = (F.abs(name) > most) & (F.abs(name) < float("inf"))
        fits = fits & ~F.coalesce(too_large, F.lit(False))
    return fits


def usable_bars(bars: DataFrame) -> DataFrame:
    """``clean_bars`` without those that do not fit the fact. The check reads the landed
    columns: on top of the cleaned ones it grows too large for Spark to compile well."""
    return clean_bars(bars.filter(fits_fact()))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str], seq: str = "_seq") -> DataFrame:
    """Last-wins reduction: per key, the values of the row with the largest seq.

    One ``max_by`` per column rather than one over a struct: each keeps a
    fixed-width buffer, so the aggregate runs hash-based and combines map-side
    before the shuffle, and columns a query never reads are pruned from it.
    All columns agree on the winning row because rows sharing the winning seq
    are landed copies.
    """
    winners = [F.max_by(v, seq).alias(v) for v in values]
    return df.groupBy(*keys).agg(*winners, F.max(seq).alias(seq))


def latest_bar_per_key(bars: DataFrame) -> DataFrame:
    """Latest arrival per (ticker key, whole second) of the landed bars."""
    cleaned = clean_bars(bars)
    return latest_per_key(cleaned, ["ticker", "price_time"], list(BAR_METRICS))


def symbol_keys(dim: DataFrame) -> DataFrame:
    """(stock_sk, ticker) pairs: each company's symbol as a match key."""
    return dim.select("stock_sk", ticker_key("stock_symbol").alias("ticker"))


def resolve_bars(cleaned: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner-join cleaned bars to every company whose symbol key equals theirs."""
    return cleaned.join(small_side(symbol_keys(dim)), "ticker", "inner")


def to_fact_row(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Project resolved, de-duplicated bars onto the fact's typed columns."""
    return df.select(
        F.col("stock_sk").cast("long"),
        "price_time",
        *[F.col(c).cast(PRICE_DECIMAL).alias(c) for c in PRICE_COLUMNS[:4]],
        F.col("volume").cast("long").alias("volume"),
        *[F.col(c).cast(PRICE_DECIMAL).alias(c) for c in PRICE_COLUMNS[4:]],
        ntz_literal(now).alias("inserted_at"),
        F.to_date("price_time").alias("trade_date"),
    )


def price_fact(bars: DataFrame, dim: DataFrame, now: dt.datetime) -> DataFrame:
    """The price fact a load of ``bars`` produces against ``dim``.

    Bars with a value too large for the fact are left out, as they are rejected.
    Tickers are resolved first, so unknown ones drop before the shuffle, and the
    last arrival per (stock_sk, price_time) is kept. The narrow key table is
    broadcast only if it is counted to be small.
    """
    usable = usable_bars(bars)
    latest = latest_per_key(resolve_bars(usable, dim), ["stock_sk", "price_time"], list(BAR_METRICS))
    return to_fact_row(latest, now)
