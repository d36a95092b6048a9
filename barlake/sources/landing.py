"""Declared-schema reads of the landing area.

A landing root holds one Parquet table per feed, ``<root>/<name>.parquet``.
Reads never infer types, so Parquet column pruning and filter pushdown reach
the files, and a feed whose layout drifts fails at read time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.functions.columns import ticker_key
from barlake.schemas import COMPANY_ATTRIBUTES, PROFILE_FIELDS

FEEDS = {
    "intraday_bars": schemas.INTRADAY_BARS,
    "company_profiles": schemas.COMPANY_PROFILES,
    "cash_flow_statements": schemas.CASH_FLOW_STATEMENTS,
    "dim_company": schemas.DIM_COMPANY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, table_path(root, "intraday_bars"), schemas.INTRADAY_BARS)


def read_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, table_path(root, "company_profiles"), schemas.COMPANY_PROFILES)


def read_cash_flow_statements(spark: SparkSession, root: str) -> DataFrame:
    return _read(
        spark, table_path(root, "cash_flow_statements"), schemas.CASH_FLOW_STATEMENTS
    )


def read_dim_company(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, table_path(root, "dim_company"), schemas.DIM_COMPANY)


def read_watchlist_panels(spark: SparkSession, root: str) -> DataFrame:
    """Wide panels: their ticker set is part of the file, so the schema is read
    from the footer and then checked for the bar_time and _seq columns."""
    df = spark.read.parquet(table_path(root, "watchlist_panels"))
    fields = {f.name: f.dataType for f in df.schema.fields}
    if not isinstance(fields.get("bar_time"), T.TimestampNTZType):
        raise ValueError("watchlist panels need a TIMESTAMP_NTZ bar_time column")
    if not isinstance(fields.get("_seq"), T.LongType):
        raise ValueError("watchlist panels need a BIGINT _seq column")
    for name, dtype in fields.items():
        if name not in ("bar_time", "_seq") and not isinstance(dtype, T.DoubleType):
            raise ValueError(f"panel column {name} must be DOUBLE, found {dtype}")
    return df


def validate_landed(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` carries every expected column with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in have:
            raise ValueError(f"{name}: missing column {field.name}")
        if have[field.name] != field.dataType:
            raise ValueError(
                f"{name}: column {field.name} is {have[field.name]}, "
                f"expected {field.dataType}"
            )
    return df


def _requested(spark: SparkSession, symbols: Iterable[str]) -> DataFrame:
    rows = sorted({s for s in symbols})
    return spark.createDataFrame([(s,) for s in rows], "requested string")


def scan_company_profiles(profiles: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """One row per requested symbol with its ten profile fields as landed.

    Symbols match ignoring case; the profile with the largest _seq wins. A
    symbol without a profile keeps its row with NULL fields.
    """
    spark = profiles.sparkSession
    wanted = _requested(spark, symbols)
    wanted_keys = wanted.select(F.lower("requested").alias("symbol_key")).distinct()
    latest = (
        profiles.withColumn("symbol_key", F.lower("stock_symbol"))
        .join(F.broadcast(wanted_keys), "symbol_key", "left_semi")
        .groupBy("symbol_key")
        .agg(F.max_by(F.struct(*PROFILE_FIELDS), "_seq").alias("p"))
    )
    joined = wanted.withColumn("symbol_key", F.lower("requested")).join(
        latest, "symbol_key", "left"
    )
    return joined.select(
        F.col("requested").alias("stock_symbol"),
        *[
            F.col(f"p.{field}").alias(attr)
            for field, attr in zip(PROFILE_FIELDS, COMPANY_ATTRIBUTES)
        ],
    )


def scan_cash_flows(statements: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Statement rows of the requested symbols (ignoring case), copies kept."""
    keys = sorted({s.lower() for s in symbols})
    return statements.filter(F.lower("stock_symbol").isin(keys)).select(
        "stock_symbol", "line_item", "periods", "_seq"
    )


def scan_price_bars(bars: DataFrame, symbols: Iterable[str], day: dt.date | None = None) -> DataFrame:
    """Landed bars of the requested symbols on one trade date, as landed.

    Tickers match the symbols ignoring case and outer spaces. Without ``day``
    the latest date holding a bar of any requested symbol is taken, as a
    scalar subquery, so the whole scan stays one lazy plan. The symbol list is
    a parameter (a watchlist), so it joins as a broadcast semi-join.
    """
    spark = bars.sparkSession
    keys = sorted({s.strip().upper() for s in symbols})
    wanted = spark.createDataFrame([(k,) for k in keys], "symbol_key string")
    chosen = (
        bars.withColumn("symbol_key", ticker_key("ticker"))
        .join(F.broadcast(wanted), "symbol_key", "left_semi")
        .drop("symbol_key")
    )
    if day is None:
        target = chosen.agg(F.max(F.to_date("bar_time"))).scalar()
    else:
        target = F.lit(day).cast("date")
    # Compared as times, so that the filter reaches the files.
    start, end = target.cast("timestamp_ntz"), F.date_add(target, 1).cast("timestamp_ntz")
    return chosen.filter((F.col("bar_time") >= start) & (F.col("bar_time") < end)).select(*schemas.field_names(schemas.INTRADAY_BARS))
