"""Data-quality reports on landed feeds, before anything reaches the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import clean_double, lower_or_null, missing, round_to_second, ticker_key
from barlake.operators.joins import small_side
from barlake.operators.prices import fits_fact
from barlake.operators.reshape import all_missing, melt_prices, panel_columns
from barlake.schemas import BAR_METRICS, PROFILE_FIELDS

# _seq values per block when a per-ticker running aggregate is split up.
SEQ_BLOCK = 1 << 20


def round_bar_times(bars: DataFrame) -> DataFrame:
    """Per (ticker key, whole second): landed rows and distinct original times."""
    return bars.groupBy(
        ticker_key("ticker").alias("ticker"), round_to_second("bar_time").alias("price_time")
    ).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct("bar_time").alias("distinct_times"),
    )


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """One row per landed row and broken consistency check.

    NaN counts as missing and a missing value breaks no check.
    """
    def v(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    o, h, lo, c, vol = (v(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume"))
    checks = [
        ("high_below_low", h < lo),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        (
            "bad_volume",
            (vol < 0) | vol.isin(float("inf"), float("-inf")) | ((vol % 1) != 0),
        ),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return bars.select("bar_time", "ticker", "_seq", F.explode(broken).alias("check"))


def late_bar_arrivals(bars: DataFrame) -> DataFrame:
    """Per ticker: rows, rows that arrived after a later bar, and the largest
    lateness in minutes.

    The running "latest time seen so far" is a prefix maximum in _seq order.
    It is computed per (ticker, _seq block) and chained across blocks from a
    per-block maximum, so a hot ticker is spread over many tasks.
    """
    rows = bars.select(
        ticker_key("ticker").alias("ticker"),
        round_to_second("bar_time").alias("t"),
        "_seq",
        F.floor(F.col("_seq") / SEQ_BLOCK).alias("block"),
    )
    block_max = rows.groupBy("ticker", "block").agg(F.max("t").alias("block_t"))
    carry = block_max.select(
        "ticker",
        "block",
        F.max("block_t")
        .over(Window.partitionBy("ticker").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry_t"),
    )
    # A range frame ending at -1 on _seq excludes rows sharing this _seq
    # (landed copies), so only strictly earlier arrivals count.
    earlier = Window.partitionBy("ticker", "block").orderBy("_seq").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.join(small_side(carry), ["ticker", "block"]).withColumn(
        "seen_t", F.greatest(F.max("t").over(earlier), F.col("carry_t"))
    )
    lateness = F.when(
        F.col("seen_t") > F.col("t"),
        F.timestamp_diff("MICROSECOND", F.col("t"), F.col("seen_t")) / 60_000_000.0,
    )
    return seen.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count(lateness).alias("late_rows"),
        F.coalesce(F.max(lateness), F.lit(0.0)).alias("max_lateness_minutes"),
    ).select("ticker", F.col("landed_rows").cast("long"), F.col("late_rows").cast("long"), F.col("max_lateness_minutes").cast("double"))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Per (ticker key, whole second) landed more than once: versions, distinct
    value sets, first and last _seq and how the open moved between them."""
    def nn(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    keyed = bars.select(
        ticker_key("ticker").alias("ticker"),
        round_to_second("bar_time").alias("price_time"),
        "_seq",
        F.struct(*[nn(m).alias(m) for m in BAR_METRICS]).alias("vals"),
    )
    agg = keyed.groupBy("ticker", "price_time").agg(
        F.count_distinct("_seq").alias("versions"),
        F.count_distinct("vals").alias("value_sets"),
        F.min("_seq").alias("first_seq"),
        F.max("_seq").alias("last_seq"),
        F.min_by("vals.open_price", "_seq").alias("first_open"),
        F.max_by("vals.open_price", "_seq").alias("last_open"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "ticker",
        "price_time",
        F.col("versions").cast("long"),
        F.col("value_sets").cast("long"),
        "first_seq",
        "last_seq",
        (F.col("last_open") - F.col("first_open")).alias("open_change"),
    )


def _comparable(df: DataFrame) -> DataFrame:
    """Columns made groupable: maps become sorted entry arrays."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(field.name))).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def landing_duplicates(name: str, df: DataFrame, by_content: bool = False) -> DataFrame:
    """total, distinct and repeated rows of one landed table.

    By default rows are identified by ``_seq``: the landing contract gives
    exact copies (a file landed twice) the same arrival number and every
    other row its own, so only one narrow column is shuffled. With
    ``by_content`` whole rows are compared instead.
    """
    if by_content:
        comparable = _comparable(df)
        groups = comparable.groupBy(*comparable.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = groups.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    else:
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_distinct("_seq").alias("distinct_rows")
        )
    return counts.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated"),
    )


def duplicate_landings(tables: dict[str, DataFrame], by_content: bool = False) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = landing_duplicates(name, df, by_content)
        out = part if out is None else out.unionByName(part)
    return out


def symbol_coverage_daily(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Per landed date: rows, distinct ticker keys, and how many the
    warehouse knows."""
    per_key = bars.groupBy(F.to_date("bar_time").alias("trade_date"), ticker_key("ticker").alias("ticker")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = dim.select(ticker_key("stock_symbol").alias("ticker")).distinct().withColumn("known", F.lit(True))
    joined = per_key.join(small_side(known), "ticker", "left")
    agg = joined.groupBy("trade_date").agg(
        F.sum("rows").alias("landed_rows"),
        F.count("ticker").alias("distinct_tickers"),
        F.count(F.when(F.col("known"), F.col("ticker"))).alias("resolved_tickers"),
    )
    return agg.select(
        "trade_date",
        F.col("landed_rows").cast("long"),
        F.col("distinct_tickers").cast("long"),
        F.col("resolved_tickers").cast("long"),
        (F.col("distinct_tickers") - F.col("resolved_tickers")).cast("long").alias("unknown_tickers"),
    )


def distinct_tickers_daily_approx(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landed date: exact rows and a HyperLogLog++ count of ticker keys."""
    return bars.groupBy(F.to_date("bar_time").alias("trade_date")).agg(
        F.count(F.lit(1)).cast("long").alias("landed_rows"),
        F.approx_count_distinct(ticker_key("ticker"), rsd).cast("long").alias("approx_tickers"),
    )


def profile_completeness(profiles: DataFrame) -> DataFrame:
    """Share of filled values per field over each company's latest profile."""
    latest = profiles.groupBy(F.lower("stock_symbol").alias("symbol")).agg(
        F.max_by(F.struct(*PROFILE_FIELDS), "_seq").alias("p")
    )
    filled = [
        F.count(F.when(F.trim(F.col(f"p.{f}")) != "", F.lit(1))).alias(f) for f in PROFILE_FIELDS
    ]
    counts = latest.agg(F.count(F.lit(1)).alias("companies"), *filled)
    stacked = ", ".join(f"'{f}', `{f}`" for f in PROFILE_FIELDS)
    long = counts.selectExpr("companies", f"stack({len(PROFILE_FIELDS)}, {stacked}) AS (field, filled)")
    return long.select(
        "field",
        F.col("companies").cast("long"),
        F.col("filled").cast("long"),
        (F.col("filled") / F.col("companies")).cast("double").alias("filled_share"),
    )


def rejected_bars(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Landed rows a price load cannot use: unknown ticker, no values, or a
    value too large for the fact."""
    known = dim.select(ticker_key("stock_symbol").alias("key")).distinct().withColumn("known", F.lit(True))
    joined = bars.withColumn("key", ticker_key("ticker")).join(small_side(known), "key", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_ticker"))
        .when(all_missing(*BAR_METRICS), F.lit("empty"))
        .when(~fits_fact(), F.lit("out_of_range"))
    )
    return joined.select("bar_time", "ticker", "_seq", reason.alias("reason")).filter(F.col("reason").isNotNull())


def price_load_balance(bars: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of every landed bar, per trade date, next to the stored fact's rows.

    Each row counts once: ``copies`` of a _seq beyond the first, ``unknown_ticker``,
    ``empty``, ``superseded`` by a later arrival for the same ticker and second, or
    ``written``. ``expected_rows`` is what the fact should hold: one row per written bar
    and company of its ticker.

    Bars of one ticker and second are summed first, so a hot ticker or date never
    meets in one task."""
    companies = dim.groupBy(ticker_key("stock_symbol").alias("key")).agg(F.count("*").alias("companies"))
    once = bars.groupBy("_seq").agg(F.count("*").alias("landed"), *[F.first(c).alias(c) for c in ("ticker", "bar_time", *BAR_METRICS)])
    known = once.withColumn("key", ticker_key("ticker")).join(small_side(companies), "key", "left")
    unknown = F.col("companies").isNull()
    empty = ~unknown & F.coalesce(*[clean_double(m) for m in BAR_METRICS]).isNull()
    keys = known.groupBy("key", round_to_second("bar_time").alias("price_time")).agg(
        F.sum("landed").alias("landed_rows"),
        F.sum(F.col("landed") - 1).alias("copies"),
        F.count_if(unknown).alias("unknown_ticker"),
        F.count_if(empty).alias("empty"),
        F.count_if(~unknown & ~empty).alias("usable"),
        F.first("companies").alias("companies"),
    )
    written = F.least("usable", F.lit(1))
    dates = keys.groupBy(F.to_date("price_time").alias("trade_date")).agg(
        *[F.sum(c).alias(c) for c in ("landed_rows", "copies", "unknown_ticker", "empty")],
        F.sum(F.col("usable") - written).alias("superseded"),
        F.sum(written).cast("long").alias("written"),
        F.coalesce(F.sum(written * F.col("companies")), F.lit(0)).alias("expected_rows"),
    )
    stored = fact.groupBy("trade_date").agg(F.count("*").alias("fact_rows"))
    return dates.join(stored, "trade_date", "left").withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)))


def unbalanced_dates(balance: DataFrame) -> DataFrame:
    """Trade dates on which the stored fact lost or gained rows."""
    return balance.filter("fact_rows <> expected_rows")


def panel_long_reconciliation(panels: DataFrame, bars: DataFrame) -> DataFrame:
    """Disagreements between watchlist bars from wide panels and the long feed,
    per (ticker, whole second) after last-wins on each side."""
    tickers = sorted(t.upper() for t in panel_columns(panels.columns))
    panel = melt_prices(panels).select(
        F.col("ticker"), round_to_second("bar_time").alias("price_time"), "open_price", "close_price", "_seq"
    )
    long = bars.withColumn("ticker", ticker_key("ticker")).filter(
        F.col("ticker").isin(tickers) & ~all_missing(*BAR_METRICS)
    ).select(
        "ticker",
        round_to_second("bar_time").alias("price_time"),
        F.when(~F.isnan("open_price"), F.col("open_price")).alias("open_price"),
        F.when(~F.isnan("close_price"), F.col("close_price")).alias("close_price"),
        "_seq",
    )

    def latest(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("ticker", "price_time").agg(
            F.max_by(F.struct("open_price", "close_price"), "_seq").alias("w")
        ).select(
            "ticker",
            "price_time",
            F.col("w.open_price").alias(f"{side}_open"),
            F.col("w.close_price").alias(f"{side}_close"),
            F.lit(True).alias(f"in_{side}"),
        )

    joined = latest(panel, "panel").join(latest(long, "long"), ["ticker", "price_time"], "full_outer")
    status = (
        F.when(F.col("in_long").isNull(), F.lit("panel_only"))
        .when(F.col("in_panel").isNull(), F.lit("long_only"))
        .when(
            ~F.col("panel_open").eqNullSafe(F.col("long_open"))
            | ~F.col("panel_close").eqNullSafe(F.col("long_close")),
            F.lit("differs"),
        )
    )
    return joined.select(
        "ticker", "price_time", status.alias("status"), "panel_open", "long_open", "panel_close", "long_close"
    ).filter(F.col("status").isNotNull())
