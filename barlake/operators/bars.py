"""Analytics over the price fact: bars rolled up, returns, volatility, gaps,
corporate actions and leaders.

Aggregates group by (stock, hour) or (stock, day) and combine map-side.
Sequences within a stock use (stock, trade date) partitions, bounded by the
fact's one-row-per-second key, and reach across days only through small
per-day tables, so a ticker holding a third of the rows still spreads out.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.columns import floor_hour
from barlake.operators.joins import small_side
from barlake.operators.sequences import BLOCK_ROWS, blocked_rows_window
from barlake.operators.stats import with_company

SESSION_SLOTS = 78  # 09:30, 09:35 ... 15:55
SESSION_OPEN_MINUTE = 9 * 60 + 30


def _first_value(value: str, order: str = "price_time") -> Column:
    """Value of the earliest row whose ``value`` is not NULL."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def _last_value(value: str, order: str = "price_time") -> Column:
    """Value of the latest row whose ``value`` is not NULL."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def _ohlcv(fact: DataFrame, period: Column, period_name: str) -> DataFrame:
    return fact.groupBy("stock_sk", period.alias(period_name)).agg(
        _first_value("open_price").alias("open"),
        F.max("high_price").alias("high"),
        F.min("low_price").alias("low"),
        _last_value("close_price").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def hourly_ohlcv(fact: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and bar count per stock and clock hour."""
    return _ohlcv(fact, floor_hour("price_time"), "hour")


def daily_ohlcv(fact: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and bar count per stock and trade date."""
    return _ohlcv(fact, F.col("trade_date"), "trade_date")


def hourly_vwap(fact: DataFrame) -> DataFrame:
    """Volume-weighted typical price per stock and hour, over bars with a
    positive volume and all of high, low and close."""
    ok = (
        F.col("high_price").isNotNull()
        & F.col("low_price").isNotNull()
        & F.col("close_price").isNotNull()
        & (F.col("volume") > 0)
    )
    typical = (
        F.col("high_price").cast("double")
        + F.col("low_price").cast("double")
        + F.col("close_price").cast("double")
    ) / 3.0
    agg = fact.groupBy("stock_sk", floor_hour("price_time").alias("hour")).agg(
        F.sum(F.when(ok, typical * F.col("volume"))).alias("pv"),
        F.sum(F.when(ok, F.col("volume"))).alias("v"),
    )
    return agg.select(
        "stock_sk",
        "hour",
        (F.col("pv") / F.col("v")).alias("vwap"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("volume"),
    )


def ratio_pct(value: Column, base: Column) -> Column:
    """(value - base) / base * 100 as DOUBLE, NULL for a zero or NULL base."""
    return ((value - base) / F.when(base != 0, base) * 100).cast("double")


def daily_return(fact: DataFrame) -> DataFrame:
    """Close-to-close return per stock and trade date from each day's last close."""
    daily = fact.groupBy("stock_sk", "trade_date").agg(_last_value("close_price").alias("last_close"))
    earlier = Window.partitionBy("stock_sk").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = daily.withColumn("prev_close", F.last("last_close", ignorenulls=True).over(earlier))
    return out.select(
        "stock_sk",
        "trade_date",
        "last_close",
        "prev_close",
        ratio_pct(F.col("last_close"), F.col("prev_close")).alias("return_pct"),
    )


def intraday_volatility(fact: DataFrame) -> DataFrame:
    """Sample standard deviation of bar-to-bar close returns per stock and day."""
    before = Window.partitionBy("stock_sk", "trade_date").orderBy("price_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.last("close_price", ignorenulls=True).over(before)
    r = F.when(
        F.col("close_price").isNotNull() & prev.isNotNull(),
        F.try_divide(F.col("close_price").cast("double"), prev.cast("double")) - 1.0,
    )
    rets = fact.select("stock_sk", "trade_date", r.alias("r"))
    return rets.groupBy("stock_sk", "trade_date").agg(
        F.count("r").alias("returns"),
        F.stddev_samp("r").alias("volatility"),
    ).select(
        "stock_sk",
        "trade_date",
        F.col("returns").cast("long"),
        F.when(F.col("returns") >= 2, F.col("volatility")).alias("volatility"),
    )


def _epoch_seconds(c: str) -> Column:
    return F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(c))


def moving_average_60min(fact: DataFrame, minutes: int = 60) -> DataFrame:
    """Mean open over the same stock's bars in (t - minutes, t].

    Partitions are (stock, trade date); the last ``minutes`` of each calendar
    day are copied into the next day's partition, so a window reaching back
    over midnight still sees them.
    """
    span = minutes * 60
    rows = fact.select("stock_sk", "price_time", "trade_date", "open_price").withColumn(
        "__t", _epoch_seconds("price_time")
    )
    late = (F.hour("price_time") * 3600 + F.minute("price_time") * 60 + F.second("price_time")) > (
        86400 - span
    )
    targets = F.when(
        late,
        F.array(
            F.struct(F.col("trade_date").alias("__day"), F.lit(False).alias("__halo")),
            F.struct(F.date_add("trade_date", 1).alias("__day"), F.lit(True).alias("__halo")),
        ),
    ).otherwise(F.array(F.struct(F.col("trade_date").alias("__day"), F.lit(False).alias("__halo"))))
    haloed = rows.withColumn("__x", F.explode(targets)).select("*", "__x.__day", "__x.__halo")
    w = Window.partitionBy("stock_sk", "__day").orderBy("__t").rangeBetween(-(span - 1), 0)
    out = haloed.select(
        "stock_sk",
        "price_time",
        "open_price",
        "__halo",
        F.count(F.lit(1)).over(w).alias("window_bars"),
        F.avg("open_price").over(w).cast("decimal(22,10)").alias("mvg_avg_60min"),
    )
    return out.filter(~F.col("__halo")).select(
        "stock_sk", "price_time", "open_price", F.col("window_bars").cast("long"), "mvg_avg_60min"
    )


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _running(terms: pa.Array, factors: pa.Array, start: pa.Array) -> pa.Array:
    """Running values of e = term + factor * e from ``start``; NULL without a start."""
    out = []
    for added, kept, e in zip(terms.to_pylist(), factors.to_pylist(), start.to_pylist(), strict=True):
        out.append(None if e is None else [e := a + k * e for a, k in zip(added, kept, strict=True)])
    return pa.array(out, pa.list_(pa.float64()))


def ewma_open(fact: DataFrame, span: int = 13) -> DataFrame:
    """Exponentially weighted moving average of each stock's open in time order.

    The recurrence e = a*x + (1-a)*e_prev is linear, so it is split by trade date:
    each day's bars are one row, which says what the day adds and what it leaves of
    the value before it. These few numbers are chained for each stock, and every day
    then runs from its own starting value.
    """
    alpha = 2.0 / (span + 1)
    is_open = lambda bar: bar["open_price"].isNotNull()
    term = lambda bar: F.coalesce(bar["open_price"].cast("double") * alpha, F.lit(0.0))
    factor = lambda bar: F.when(is_open(bar), F.lit(1.0 - alpha)).otherwise(F.lit(1.0))

    bars = F.array_sort(F.collect_list(F.struct("price_time", "open_price"))).alias("bars")
    days = fact.groupBy("stock_sk", "trade_date").agg(bars).checkpoint()
    day = F.struct(
        "trade_date",
        F.aggregate("bars", F.lit(0.0), lambda e, bar: term(bar) + factor(bar) * e).alias("adds"),
        F.aggregate("bars", F.lit(1.0), lambda e, bar: factor(bar) * e).alias("keeps"),
        F.get(F.filter("bars", is_open), F.lit(0)).alias("first"),
    )
    stocks = days.groupBy("stock_sk").agg(F.array_sort(F.collect_list(day)).alias("days"))
    stocks = stocks.withColumn("first", F.get(F.filter("days.first", lambda bar: bar.isNotNull()), F.lit(0)))
    start = F.col("first.open_price").cast("double")
    chained = stocks.withColumn("start", start).withColumn("after", _running("days.adds", "days.keeps", "start"))
    before = chained.select("stock_sk", "first", "start", "after", F.posexplode("days").alias("i", "day")).select(
        "stock_sk",
        F.col("day.trade_date").alias("trade_date"),
        F.col("first.price_time").alias("since"),
        F.coalesce(F.get("after", F.col("i") - 1), "start").alias("before"),
    )
    levels = _running(F.transform("bars", term), F.transform("bars", factor), F.col("before"))
    rows = days.join(before, ["stock_sk", "trade_date"]).withColumn("levels", levels)
    return rows.select("stock_sk", "since", "levels", F.posexplode("bars").alias("i", "bar")).select(
        "stock_sk", "bar.price_time", "bar.open_price", F.when(F.col("bar.price_time") >= F.col("since"), F.get("levels", "i")).alias("ewma")
    )


def sector_hourly_stats(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Companies traded, mean open over bars and total volume per sector and hour."""
    joined = with_company(fact, dim, "sector")
    return joined.groupBy("sector", floor_hour("price_time").alias("hour")).agg(
        F.count_distinct("stock_sk").alias("companies"),
        F.avg(F.col("open_price").cast("double")).alias("avg_open"),
        F.sum("volume").alias("total_volume"),
    ).select("sector", "hour", F.col("companies").cast("long"), "avg_open", F.col("total_volume").cast("long"))


def sector_leaders(fact: DataFrame, dim: DataFrame, top: int = 3) -> DataFrame:
    """Per sector, the companies with the ``top`` highest daily returns on the
    data's last trade date, ties kept."""
    last_day = fact.agg(F.max("trade_date")).scalar()
    returns = daily_return(fact).filter(
        (F.col("trade_date") == last_day) & F.col("return_pct").isNotNull()
    )
    joined = with_company(returns, dim, "stock_symbol", "sector")
    w = Window.partitionBy("sector").orderBy(F.desc("return_pct"))
    ranked = joined.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "sector", "stock_sk", "stock_symbol", "return_pct", F.col("rank").cast("long")
    )


def volume_leaders_daily(fact: DataFrame, dim: DataFrame, top: int = 10) -> DataFrame:
    """Per trade date, the ``top`` stocks by share volume, ties kept.

    The ``rank <= top`` filter lets Spark cut each day to its leaders per map
    task before the shuffle (a partial window group limit).
    """
    joined = with_company(fact, dim, "stock_symbol")
    per_day = joined.groupBy("trade_date", "stock_sk", "stock_symbol").agg(
        F.sum("volume").alias("volume")
    ).filter(F.col("volume").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.desc("volume"))
    ranked = per_day.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "trade_date", "stock_sk", "stock_symbol", F.col("volume").cast("long"), F.col("rank").cast("long")
    )


def dividend_events(fact: DataFrame) -> DataFrame:
    """Every bar carrying a cash dividend, with its open."""
    return fact.filter(F.col("dividends") > 0).select(
        "stock_sk", "trade_date", "price_time", "dividends", "open_price"
    )


def split_events(fact: DataFrame) -> DataFrame:
    """Every bar carrying a split, with its ratio (new shares per old share)."""
    return fact.filter(F.col("stock_splits") > 0).select(
        "stock_sk", "trade_date", "price_time", F.col("stock_splits").alias("ratio")
    )


def with_split_factor(fact: DataFrame) -> DataFrame:
    """Add ``factor``, the product of all splits on later days.

    It is a suffix product over a per-(stock, day) table, one row per day, joined
    back on (stock, trade date).
    """
    day_ratio = fact.groupBy("stock_sk", "trade_date").agg(
        F.coalesce(
            F.product(F.when(F.col("stock_splits") > 0, F.col("stock_splits").cast("double"))),
            F.lit(1.0),
        ).alias("ratio")
    )
    later = Window.partitionBy("stock_sk").orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    factors = day_ratio.select(
        "stock_sk", "trade_date", F.coalesce(F.product("ratio").over(later), F.lit(1.0)).alias("factor")
    )
    return fact.join(small_side(factors), ["stock_sk", "trade_date"])


def split_adjusted_prices(fact: DataFrame) -> DataFrame:
    """Prices divided and volume multiplied by the product of all later splits."""
    f = F.col("factor")
    return with_split_factor(fact).select(
        "stock_sk",
        "price_time",
        (F.col("open_price").cast("double") / f).alias("adj_open"),
        (F.col("high_price").cast("double") / f).alias("adj_high"),
        (F.col("low_price").cast("double") / f).alias("adj_low"),
        (F.col("close_price").cast("double") / f).alias("adj_close"),
        (F.col("volume").cast("double") * f).alias("adj_volume"),
    )


def _slot(c: str) -> Column:
    """Session slot index of a time (0 for 09:30 ... 77 for 15:55), else NULL."""
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    idx = (minute_of_day - SESSION_OPEN_MINUTE) / 5
    on_grid = (
        (F.second(c) == 0)
        & ((minute_of_day - SESSION_OPEN_MINUTE) % 5 == 0)
        & (minute_of_day >= SESSION_OPEN_MINUTE)
        & (idx < SESSION_SLOTS)
        & (F.date_part(F.lit("SECOND"), F.col(c)) == F.floor(F.date_part(F.lit("SECOND"), F.col(c))))
    )
    return F.when(on_grid, idx.cast("int"))


def _slot_time(day: Column, slot: Column) -> Column:
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(9), F.lit(30), F.lit(0))
    return F.timestamp_add("MINUTE", slot * 5, start)


def bar_gaps(fact: DataFrame) -> DataFrame:
    """Session slots present and missing per stock and trade date."""
    on_grid = fact.select("stock_sk", "trade_date", _slot("price_time").alias("slot")).filter(
        F.col("slot").isNotNull()
    )
    per_day = on_grid.groupBy("stock_sk", "trade_date").agg(F.collect_set("slot").alias("slots"))
    first_missing = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(SESSION_SLOTS - 1)), F.col("slots")))
    return per_day.select(
        "stock_sk",
        "trade_date",
        F.size("slots").cast("long").alias("present"),
        (F.lit(SESSION_SLOTS) - F.size("slots")).cast("long").alias("missing"),
        F.when(first_missing.isNotNull(), _slot_time(F.col("trade_date"), first_missing)).alias("first_missing"),
    )


def gap_filled_bars(fact: DataFrame) -> DataFrame:
    """Each stock's session grid from its first to its last on-grid bar, with
    missing slots filled from the last known close (volume 0).

    Grid rows are generated per stock and day from ``sequence``, matched to the
    trade dates present, and left-joined to the fact. The carried close comes
    from a per-day table of last closes chained across days, and within a day
    from a window over that day's rows.
    """
    dates = fact.select("trade_date").distinct()
    slotted = fact.withColumn("slot", _slot("price_time"))
    span = slotted.filter(F.col("slot").isNotNull()).groupBy("stock_sk").agg(
        F.min("price_time").alias("first_t"), F.max("price_time").alias("last_t")
    )
    stock_days = span.select(
        "stock_sk",
        "first_t",
        "last_t",
        F.explode(F.sequence(F.to_date("first_t"), F.to_date("last_t"))).alias("trade_date"),
    ).join(F.broadcast(dates), "trade_date")
    # Few bytes become many rows, so they are spread out by number and not by size.
    parts = max(1, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stock_days = stock_days.repartition(parts, "stock_sk", "trade_date")
    grid = stock_days.select(
        "stock_sk",
        "trade_date",
        "first_t",
        "last_t",
        F.explode(F.sequence(F.lit(0), F.lit(SESSION_SLOTS - 1))).alias("slot"),
    ).withColumn("price_time", _slot_time(F.col("trade_date"), F.col("slot"))).filter(
        F.col("price_time").between(F.col("first_t"), F.col("last_t"))
    ).select("stock_sk", "trade_date", "price_time", F.lit(True).alias("on_grid"))

    values = fact.select(
        "stock_sk", "trade_date", "price_time", "open_price", "high_price", "low_price", "close_price", "volume",
        F.lit(True).alias("in_fact"),
    )
    # Grid slots with their fact row if any, plus off-grid fact rows that can
    # still supply a carried close.
    merged = grid.join(values, ["stock_sk", "trade_date", "price_time"], "full_outer")

    day_close = values.groupBy("stock_sk", "trade_date").agg(_last_value("close_price").alias("day_close"))
    earlier_days = Window.partitionBy("stock_sk").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The grid's days count too, so a day without any row still gets the close.
    days = day_close.join(stock_days.select("stock_sk", "trade_date"), ["stock_sk", "trade_date"], "full_outer")
    incoming = days.select(
        "stock_sk", "trade_date", F.last("day_close", ignorenulls=True).over(earlier_days).alias("incoming")
    )
    earlier_rows = Window.partitionBy("stock_sk", "trade_date").orderBy("price_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_carry = merged.join(incoming, ["stock_sk", "trade_date"], "left").withColumn(
        "carried",
        F.coalesce(F.last("close_price", ignorenulls=True).over(earlier_rows), F.col("incoming")),
    )
    filled = F.col("in_fact").isNull()

    def pick(c: str) -> Column:
        return F.when(filled, F.col("carried")).otherwise(F.col(c)).alias(c)

    return with_carry.filter(F.col("on_grid")).select(
        "stock_sk",
        "price_time",
        pick("open_price"),
        pick("high_price"),
        pick("low_price"),
        pick("close_price"),
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )


def volume_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate volume quartiles and 99th percentile per stock, with the
    exact count; the quantile summaries merge map-side with bounded memory."""
    agg = fact.filter(F.col("volume").isNotNull()).groupBy("stock_sk").agg(
        F.count("volume").alias("n"),
        F.percentile_approx("volume", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "stock_sk",
        F.col("n").cast("long"),
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def bar_anomaly_detection(fact: DataFrame, lookback: int = 78, min_rows: int = 20, threshold: float = 6.0) -> DataFrame:
    """Bars whose open lies ``threshold`` or more population standard
    deviations from the mean of the stock's ``lookback`` previous opens."""
    opens = fact.filter(F.col("open_price").isNotNull()).select(
        "stock_sk", "trade_date", "price_time", "open_price", F.col("open_price").cast("double").alias("x")
    )
    scored = blocked_rows_window(
        opens,
        "stock_sk",
        "trade_date",
        "price_time",
        lookback,
        lambda w: {
            "m": F.avg("x").over(w),
            "s": F.stddev_pop("x").over(w),
            "n": F.count("x").over(w),
        },
        frame_end=-1,
    )
    z = (F.col("x") - F.col("m")) / F.col("s")
    return scored.filter((F.col("n") >= min_rows) & (F.col("s") > 0)).select(
        "stock_sk", "price_time", "open_price", z.alias("z")
    ).filter(F.abs(F.col("z")) >= threshold)


def moving_average_backtest(fact: DataFrame, preceding: int = 12, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Growth of each stock if held only while its split-adjusted open is above the
    mean of itself and the ``preceding`` opens before it, next to holding it throughout.

    Missing, zero and negative opens are left out first. A bar's gain is known at the
    next bar, so each bar looks back: the frame that ends one row before it gives the
    earlier bar's price and average, also over the border of a block. Growth is a
    product, which Spark multiplies up per task before it shuffles one row per stock.
    """
    opens = with_split_factor(fact).select(
        "stock_sk", "trade_date", "price_time", (F.col("open_price").cast("double") / F.col("factor")).alias("x")
    )
    steps = blocked_rows_window(
        opens.filter(F.col("x") > 0),
        "stock_sk",
        "trade_date",
        "price_time",
        preceding + 1,
        lambda w: {"before": F.last("x").over(w), "average": F.avg("x").over(w)},
        block_rows=block_rows,
        frame_end=-1,
    ).filter(F.col("before").isNotNull())
    held = F.col("before") - F.col("average") > F.col("average") * 1e-9
    return steps.groupBy("stock_sk").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(held).alias("held_bars"),
        F.product(F.when(held, F.col("x") / F.col("before")).otherwise(1.0)).alias("rule_growth"),
        (F.max_by("x", "price_time") / F.min_by("before", "price_time")).alias("hold_growth"),
    )
