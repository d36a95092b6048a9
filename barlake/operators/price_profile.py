"""How often, and with what volume, each stock traded at each price in each hour.

A profile is a table of counts, so a bar can be taken out of it again: what a load
changed is added with a sign, and no other bar of the hour is read. Means and exact
percentiles of an hour follow from its counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import floor_hour, format_minute
from barlake.operators.stats import with_company

KEY = ("stock_sk", "hour", "open_price", "trade_date")
COUNTS = ("bars", "volume_bars", "volume_sum")


def signed_counts(fact: DataFrame, sign: int) -> DataFrame:
    """One row for each fact row with an open, counting ``sign`` at its price."""
    return fact.filter("open_price IS NOT NULL").select(
        "stock_sk",
        floor_hour("price_time").alias("hour"),
        "open_price",
        "trade_date",
        F.lit(sign).cast("long").alias("bars"),
        F.when(F.col("volume").isNull(), 0).otherwise(sign).cast("long").alias("volume_bars"),
        F.coalesce(F.col("volume") * sign, F.lit(0)).cast("long").alias("volume_sum"),
    )


def changed_counts(before: DataFrame, batch: DataFrame) -> DataFrame:
    """What upserting ``batch`` into the fact ``before`` changes: every batch row counts
    at its price, and the stored row that it replaces no longer does."""
    replaced = before.join(batch.select("stock_sk", "price_time", "trade_date"), ["stock_sk", "price_time", "trade_date"], "left_semi")
    return signed_counts(batch, 1).unionByName(signed_counts(replaced, -1))


def add_counts(*counts: DataFrame) -> DataFrame:
    """Sum of profiles and changes. A price that no bar has any more stays with a count
    of 0, so that a date left without any price still replaces its stored rows."""
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNTS])


def price_profile(profile: DataFrame) -> DataFrame:
    """The counts as a report: bars and volume per stock, hour and price; the volume is
    NULL where no bar had one."""
    volume = F.when(F.col("volume_bars") > 0, F.col("volume_sum"))
    return profile.filter("bars > 0").select("stock_sk", "hour", "open_price", "bars", volume.alias("volume"))


def stats_of_profile(profile: DataFrame, dim: DataFrame) -> DataFrame:
    """``hourly_stats`` of all hours with an open, from the counts alone: Spark's exact
    percentile takes each price as often as it was counted."""
    total = F.sum((F.col("open_price") * F.col("bars")).cast("decimal(38,6)"))
    agg = with_company(profile.filter("bars > 0"), dim).groupBy("stock_symbol", "company_name", "hour").agg(
        (total.cast("decimal(28,6)") / F.sum("bars")).alias("avg_open"),
        F.percentile(F.col("open_price").cast("double"), [0.05, 0.95], F.col("bars")).alias("p"),
    )
    return agg.select(
        "stock_symbol",
        "company_name",
        format_minute("hour").alias("price_hour"),
        F.col("avg_open").cast("decimal(22,10)").alias("avg_open"),
        F.col("p")[0].cast("decimal(20,8)").alias("open_price_p5"),
        F.col("p")[1].cast("decimal(20,8)").alias("open_price_p95"),
    )
