"""Declared schemas of landed inputs and warehouse tables.

Nothing is inferred on read: every reader passes one of these, so a file that
drifts from the expected layout fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven per-bar measures, in the order the vendor sends them.
BAR_METRICS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
)

# Metric names as they appear in wide watchlist panel columns, sorted.
PANEL_METRICS = tuple(sorted(BAR_METRICS))

# The ten type 1 attributes of a company.
COMPANY_ATTRIBUTES = (
    "company_name",
    "address1",
    "city",
    "state",
    "zip",
    "country",
    "phone",
    "website",
    "industry",
    "sector",
)

# Profile fields as landed; shortName becomes company_name.
PROFILE_FIELDS = ("shortName",) + COMPANY_ATTRIBUTES[1:]

PRICE_DECIMAL = T.DecimalType(18, 6)
CASH_DECIMAL = T.DecimalType(24, 2)

INTRADAY_BARS = T.StructType(
    [
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in BAR_METRICS]
    + [T.StructField("_seq", T.LongType())]
)

COMPANY_PROFILES = T.StructType(
    [T.StructField("stock_symbol", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]
    + [T.StructField("_seq", T.LongType())]
)

CASH_FLOW_STATEMENTS = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("periods", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("_seq", T.LongType()),
    ]
)

DIM_COMPANY = T.StructType(
    [
        T.StructField("stock_sk", T.LongType()),
        T.StructField("stock_symbol", T.StringType()),
    ]
    + [T.StructField(a, T.StringType()) for a in COMPANY_ATTRIBUTES]
    + [T.StructField("inserted_at", T.TimestampNTZType())]
)

FACT_PRICE_INTRADAY = T.StructType(
    [
        T.StructField("stock_sk", T.LongType()),
        T.StructField("price_time", T.TimestampNTZType()),
        T.StructField("open_price", PRICE_DECIMAL),
        T.StructField("high_price", PRICE_DECIMAL),
        T.StructField("low_price", PRICE_DECIMAL),
        T.StructField("close_price", PRICE_DECIMAL),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", PRICE_DECIMAL),
        T.StructField("stock_splits", PRICE_DECIMAL),
        T.StructField("inserted_at", T.TimestampNTZType()),
        T.StructField("trade_date", T.DateType()),
    ]
)

HOURLY_STATS = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("price_hour", T.StringType()),
        T.StructField("avg_open", T.DecimalType(22, 10)),
        T.StructField("open_price_p5", T.DecimalType(20, 8)),
        T.StructField("open_price_p95", T.DecimalType(20, 8)),
    ]
)

PRICE_PROFILE = T.StructType(
    [
        T.StructField("stock_sk", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("open_price", PRICE_DECIMAL),
        T.StructField("bars", T.LongType()),
        T.StructField("volume_bars", T.LongType()),
        T.StructField("volume_sum", T.LongType()),
        T.StructField("trade_date", T.DateType()),
    ]
)

REJECTED_BARS = T.StructType(
    [
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("_seq", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def panel_schema(tickers: list[str]) -> T.StructType:
    """Schema of a wide panel: bar_time, ``<metric>_<ticker>`` per pair, _seq."""
    cols = [T.StructField("bar_time", T.TimestampNTZType())]
    for metric in PANEL_METRICS:
        for ticker in sorted(tickers):
            cols.append(T.StructField(f"{metric}_{ticker.lower()}", T.DoubleType()))
    cols.append(T.StructField("_seq", T.LongType()))
    return T.StructType(cols)


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
