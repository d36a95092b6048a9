"""Hourly statistics and the reports that read them.

``hourly_stats`` is the stored snapshot's definition. The reports take the
snapshot's rows and find the data's latest hour L as a scalar subquery, so no
report collects anything to the driver. Hour labels 'yyyy-MM-dd HH:mm' sort
like the times they name, so comparisons against L stay on strings and need
no per-row parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import floor_hour, format_minute, parse_minute, percent_change
from barlake.operators.joins import small_side
from barlake.operators.ranking import global_rank

STATS_COLUMNS = (
    "stock_symbol",
    "company_name",
    "price_hour",
    "avg_open",
    "open_price_p5",
    "open_price_p95",
)


def with_company(fact: DataFrame, dim: DataFrame, *cols: str) -> DataFrame:
    """Inner join of fact rows to their company; orphan facts drop out."""
    wanted = ["stock_sk", *(cols or ("stock_symbol", "company_name"))]
    return fact.join(small_side(dim.select(*wanted)), "stock_sk", "inner")


def hourly_stats(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (symbol, company name, clock hour): mean open and exact p5/p95.

    ``avg`` of DECIMAL(18,6) is DECIMAL(22,10), rounded half up. The exact
    percentile interpolates at p*(n-1); opens carry six decimals and p*(n-1)
    two, so the value has at most eight and the DECIMAL(20,8) cast is exact.
    Both aggregates combine map-side before the shuffle on the group key. The
    exact percentile buffers a group's values, and a group is one company's
    clock hour: at most 3,600 fact rows, since the fact keeps one row per
    stock and whole second.
    """
    joined = with_company(fact, dim).withColumn("hour", floor_hour("price_time"))
    agg = joined.groupBy("stock_symbol", "company_name", "hour").agg(
        F.avg("open_price").alias("avg_open"),
        F.percentile(F.col("open_price").cast("double"), [0.05, 0.95]).alias("p"),
    )
    return agg.select(
        "stock_symbol",
        "company_name",
        format_minute("hour").alias("price_hour"),
        F.col("avg_open").cast("decimal(22,10)").alias("avg_open"),
        F.col("p")[0].cast("decimal(20,8)").alias("open_price_p5"),
        F.col("p")[1].cast("decimal(20,8)").alias("open_price_p95"),
    )


def hourly_stats_approx(fact: DataFrame, dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``hourly_stats`` with bounded-memory approximate percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    memory stays bounded however many bars an hour holds; the rank error is
    at most n / accuracy.
    """
    joined = with_company(fact, dim).withColumn("hour", floor_hour("price_time"))
    agg = joined.groupBy("stock_symbol", "company_name", "hour").agg(
        F.avg("open_price").alias("avg_open"),
        F.percentile_approx("open_price", [0.05, 0.95], accuracy).alias("p"),
    )
    return agg.select(
        "stock_symbol",
        "company_name",
        format_minute("hour").alias("price_hour"),
        F.col("avg_open").cast("decimal(22,10)").alias("avg_open"),
        F.col("p")[0].cast("decimal(20,8)").alias("open_price_p5"),
        F.col("p")[1].cast("decimal(20,8)").alias("open_price_p95"),
    )


def latest_hour_label(stats: DataFrame) -> Column:
    """Scalar subquery: the largest price_hour label over all rows."""
    return stats.agg(F.max("price_hour")).scalar()


def latest_hour(stats: DataFrame) -> DataFrame:
    """One row: the latest hour as a time, and how many symbols have a row in it."""
    last = latest_hour_label(stats)
    return stats.filter(F.col("price_hour") == last).agg(
        F.count_distinct("stock_symbol").alias("symbols")
    ).select(parse_minute(last).alias("latest_hour"), F.col("symbols").cast("long"))


def hours_before(label: Column, hours: int) -> Column:
    """The label of the hour ``hours`` clock hours before ``label``."""
    return format_minute(F.timestamp_add("HOUR", F.lit(-hours), parse_minute(label)))


def trailing_hours(stats: DataFrame, hours: int = 3) -> DataFrame:
    """Rows in the ``hours`` clock hours ending at the data's latest hour."""
    cutoff = hours_before(latest_hour_label(stats), hours - 1)
    return stats.filter(F.col("price_hour") >= cutoff).select(*STATS_COLUMNS)


def hourly_return(stats: DataFrame) -> DataFrame:
    """Each row against its symbol's mean open in the latest hour L, in percent.

    The latest means are a filter plus a small aggregate (one row per symbol
    present at L), joined back instead of a window over every row.
    """
    last = latest_hour_label(stats)
    latest = (
        stats.filter(F.col("price_hour") == last)
        .groupBy("stock_symbol")
        .agg(F.max("avg_open").alias("latest_avg_open"))
    )
    out = stats.join(small_side(latest), "stock_symbol", "left").select(
        *STATS_COLUMNS,
        "latest_avg_open",
        percent_change("avg_open", "latest_avg_open").alias("hourly_return"),
    )
    return out.orderBy(F.asc_nulls_last("price_hour"), F.desc_nulls_first("hourly_return"))


def top_performers(stats: DataFrame, hours: int = 3) -> DataFrame:
    """Rank the last ``hours`` hours' rows by mean open (desc, NULLs first) and
    by p5 open (asc, NULLs last), all kept rows together."""
    kept = trailing_hours(stats, hours).select(
        "stock_symbol", "company_name", "price_hour", "avg_open", "open_price_p5"
    )
    ranked = global_rank(kept, "avg_open", "rank_highest_avg", descending=True, nulls_first=True)
    ranked = global_rank(ranked, "open_price_p5", "rank_lowest_p5", descending=False, nulls_first=False)
    return ranked.select(
        "stock_symbol",
        "company_name",
        "price_hour",
        "avg_open",
        "open_price_p5",
        "rank_highest_avg",
        "rank_lowest_p5",
    ).orderBy("rank_highest_avg", "rank_lowest_p5")


def top_performers_per_hour(stats: DataFrame, k: int = 3) -> DataFrame:
    """Within each hour, the rows with the k highest mean opens, ties kept.

    The filter on ``rank <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each hour ships at most k rows per map task.
    """
    w = Window.partitionBy("price_hour").orderBy(F.desc("avg_open"))
    ranked = stats.filter(F.col("avg_open").isNotNull()).withColumn("rank_in_hour", F.rank().over(w))
    return ranked.filter(F.col("rank_in_hour") <= k).select(
        "price_hour",
        "stock_symbol",
        "company_name",
        "avg_open",
        F.col("rank_in_hour").cast("long"),
    )


def stale_symbols(stats: DataFrame) -> DataFrame:
    """Symbols with rows but none in the latest hour, and how far they lag."""
    last = latest_hour_label(stats)
    per_symbol = stats.groupBy("stock_symbol").agg(F.max("price_hour").alias("last_hour"))
    return per_symbol.filter(F.col("last_hour") < last).select(
        "stock_symbol",
        "last_hour",
        F.timestamp_diff("HOUR", parse_minute("last_hour"), parse_minute(last))
        .cast("long")
        .alias("hours_behind"),
    )


def hour_over_hour_return(stats: DataFrame) -> DataFrame:
    """Each hour's mean open against the same symbol's previous hour with data.

    A window per (symbol, name) holds one row per hour, bounded by the time
    span rather than by the number of bars.
    """
    w = Window.partitionBy("stock_symbol", "company_name").orderBy("price_hour")
    prev = F.lag("avg_open").over(w)
    return stats.select(
        "stock_symbol", "company_name", "price_hour", "avg_open", prev.alias("prev_avg_open")
    ).withColumn("return_pct", percent_change("avg_open", "prev_avg_open"))


def moving_average(fact: DataFrame, dim: DataFrame, preceding: int = 12) -> DataFrame:
    """Each bar's open and the mean open of it and the ``preceding`` bars before
    it of the same stock (a NULL open takes a slot but is not averaged).

    The frame is positional, crossing gaps and nights, and is evaluated per
    (stock, block of positions) with a halo so a hot stock spreads over many
    tasks. Output is ordered by symbol, then time.
    """
    from barlake.functions.columns import format_second
    from barlake.operators.sequences import blocked_rows_window

    rows = fact.select("stock_sk", "price_time", "trade_date", "open_price")
    averaged = blocked_rows_window(
        rows,
        "stock_sk",
        "trade_date",
        "price_time",
        preceding,
        lambda w: {"mvg_avg_1hr": F.avg("open_price").over(w).cast("decimal(22,10)")},
    )
    joined = with_company(averaged, dim)
    return joined.orderBy(F.asc_nulls_last("stock_symbol"), F.asc_nulls_last("price_time")).select(
        "stock_symbol",
        "company_name",
        format_second("price_time").alias("price_time"),
        "open_price",
        "mvg_avg_1hr",
    )
