"""Streaming loads: landed files are read as a stream and every micro-batch
is applied with the same upsert logic as the batch loads.

All sinks use ``foreachBatch`` with writes that are idempotent per batch id:
a micro-batch replayed after a restart from the checkpoint writes the same
rows again, so the end state has no duplicates or gaps. Lateness never drops
a bar -- there is no watermark, because the keyed tables are the only state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.operators import cashflow as CF
from barlake.operators import companies as C
from barlake.operators.price_profile import add_counts, changed_counts, price_profile, signed_counts
from barlake.operators.prices import latest_per_key, price_fact, resolve_bars, usable_bars
from barlake.operators.stats import hourly_stats
from barlake.plans import loads as L
from barlake.plans.common import DEFAULT_NOW, prepare
from barlake.schemas import BAR_METRICS, COMPANY_ATTRIBUTES
from barlake.sources.warehouse import (
    TABLES,
    newest_version,
    note_versions,
    noted_versions,
    read_table,
    table_exists,
    write_table,
)


def batch_time(batch_id: int, start: dt.datetime = DEFAULT_NOW) -> dt.datetime:
    """Load time of a micro-batch: deterministic per batch id, so a replayed
    batch stamps exactly what its first attempt stamped."""
    return start + dt.timedelta(minutes=batch_id)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    return q


def landed_stream(spark: SparkSession, schema: StructType, source: str, files_per_batch: int | None) -> DataFrame:
    """Landed files under ``source`` as a stream: so many files per batch, or all
    that have landed."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_price_upsert(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    root: str,
    checkpoint: str,
    now: Callable[[int], dt.datetime] = batch_time,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Upsert every micro-batch of landed bars into the price fact."""
    prepare(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        L.upsert_prices(spark, root, price_fact(batch, dim, now(batch_id)))

    _run(landed_stream(spark, schemas.INTRADAY_BARS, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return read_table(spark, root, L.PRICES)


def stream_company_upsert(
    spark: SparkSession,
    source: str,
    seed: DataFrame,
    root: str,
    checkpoint: str,
    now: Callable[[int], dt.datetime] = batch_time,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Upsert every micro-batch of landed profiles into the dimension.

    A side table ``company_seq`` keeps the winning _seq per symbol across
    batches, so a profile that arrives after one with a larger _seq loses.
    """
    prepare(spark)
    L.current_dim(spark, root, seed)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = C.latest_profiles(batch)
        seen = read_table(spark, root, "company_seq") if table_exists(spark, root, "company_seq") else None
        if seen is not None:
            latest = latest.join(seen, "stock_symbol", "left").filter(
                F.col("seen_seq").isNull() | (F.col("_seq") > F.col("seen_seq"))
            ).drop("seen_seq")
        latest = latest.checkpoint()
        profiles = latest.select(
            "stock_symbol",
            *[F.col(a).alias(f) for a, f in zip(COMPANY_ATTRIBUTES, schemas.PROFILE_FIELDS)],
            "_seq",
        )
        write_table(C.upsert_companies(read_table(spark, root, L.DIM), profiles, now(batch_id)), root, L.DIM)
        new_seen = latest.select("stock_symbol", F.col("_seq").alias("seen_seq"))
        if seen is not None:
            new_seen = seen.unionByName(new_seen).groupBy("stock_symbol").agg(F.max("seen_seq").alias("seen_seq"))
        write_table(new_seen, root, "company_seq")

    stream = landed_stream(spark, schemas.COMPANY_PROFILES, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_table(spark, root, L.DIM)


def stream_cash_flow_upsert(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    root: str,
    checkpoint: str,
    now: Callable[[int], dt.datetime] = batch_time,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Upsert every micro-batch of landed statements into the cash-flow fact; returns
    its amounts in long form.

    ``cash_flow_seq`` keeps the winning _seq of every cell, so a statement that arrives
    after a later one changes nothing. It is written after the fact: a batch that dies
    between the two is applied again with the same outcome."""
    prepare(spark)
    cell = ["stock_sk", "fiscal_date", "line_item"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        L.keep_rejected_statements(spark, root, batch, dim)
        cells = CF.cash_flow_cells(batch, dim)
        seen = read_table(spark, root, "cash_flow_seq") if table_exists(spark, root, "cash_flow_seq") else None
        if seen is not None:
            cells = cells.join(seen, cell, "left").filter("seen_seq IS NULL OR _seq > seen_seq").drop("seen_seq")
        cells = cells.checkpoint()
        L.upsert_cash_flows(spark, root, cells, now(batch_id))
        newest = cells.select(*cell, F.col("_seq").alias("seen_seq"))
        if seen is not None:
            newest = seen.unionByName(newest).groupBy(*cell).agg(F.max("seen_seq").alias("seen_seq"))
        write_table(newest, root, "cash_flow_seq")

    _run(landed_stream(spark, schemas.CASH_FLOW_STATEMENTS, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    amounts = CF.fact_cells(read_table(spark, root, L.CASH), "inserted_at").filter("amount IS NOT NULL")
    return amounts.select(*cell, "amount", "inserted_at")


def stream_latest_bar(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Keep the latest bar (greatest price_time, latest _seq) of every stock.

    Each micro-batch is reduced to one candidate per stock with partial
    aggregation, then merged with the stored bars. The greatest wins, so a
    replayed batch changes nothing.
    """
    prepare(spark)
    order = F.struct("price_time", "_seq")

    def apply(batch: DataFrame, batch_id: int) -> None:
        bars = latest_per_key(resolve_bars(usable_bars(batch), dim), ["stock_sk", "price_time"], list(BAR_METRICS)).select(
            "stock_sk", "price_time", "_seq", "open_price", "close_price", "volume"
        )
        if table_exists(spark, root, "latest_bar"):
            bars = bars.unionByName(read_table(spark, root, "latest_bar"))
        latest = bars.groupBy("stock_sk").agg(F.max_by(F.struct(*bars.columns[1:]), order).alias("bar"))
        write_table(latest.select("stock_sk", "bar.*"), root, "latest_bar")

    _run(landed_stream(spark, schemas.INTRADAY_BARS, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    state = read_table(spark, root, "latest_bar")
    return state.select(
        "stock_sk",
        "price_time",
        F.col("open_price").cast(schemas.PRICE_DECIMAL).alias("open_price"),
        F.col("close_price").cast(schemas.PRICE_DECIMAL).alias("close_price"),
        F.col("volume").cast("long").alias("volume"),
    )


def stream_hourly_stats(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    root: str,
    checkpoint: str,
    now: Callable[[int], dt.datetime] = batch_time,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Maintain hourly statistics while bars stream in.

    Each micro-batch is upserted into the price fact; the statistics of the
    trade dates it touched are then recomputed from the fact (exact
    percentiles need every value of an hour) and replace those dates in the
    stats table. Recomputing is idempotent, so a replay never double counts.
    """
    prepare(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = L.kept_batch(price_fact(batch, dim, now(batch_id)))
        L.upsert_prices(spark, root, fresh)
        dates = fresh.select("trade_date").distinct()
        fact = read_table(spark, root, L.PRICES).join(F.broadcast(dates), "trade_date", "left_semi")
        stats = hourly_stats(fact, dim).withColumn("stats_date", F.to_date(F.substring("price_hour", 1, 10)))
        write_table(stats, root, "hourly_stats_live")

    _run(landed_stream(spark, schemas.INTRADAY_BARS, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return read_table(spark, root, "hourly_stats_live")


def stream_price_profile(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    root: str,
    checkpoint: str,
    now: Callable[[int], dt.datetime] = batch_time,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Upsert bars into the price fact and keep the profile of prices per hour with it.

    Each micro-batch adds its bars to the stored counts and takes out those that it
    replaces, and only the trade dates that it brings are written. Counts are not
    idempotent by themselves, so before its first write a batch notes the versions of
    both tables; if it is applied again after a crash, it starts from these once more.
    Superseded versions may be removed between batches, not during one.
    """
    prepare(spark)
    profile, note = "price_profile", "price_profile_basis"
    if table_exists(spark, root, L.PRICES) and not table_exists(spark, root, profile):
        write_table(add_counts(signed_counts(read_table(spark, root, L.PRICES), 1)), root, profile)

    def apply(batch: DataFrame, batch_id: int) -> None:
        basis = noted_versions(spark, root, note)
        if basis.get(checkpoint) != batch_id:
            basis = {checkpoint: batch_id, **{name: newest_version(spark, root, name) for name in (L.PRICES, profile)}}
            note_versions(spark, root, note, basis)
        fresh = L.kept_batch(price_fact(batch, dim, now(batch_id)))
        dates = F.broadcast(fresh.select("trade_date").distinct())

        def stored(name: str) -> DataFrame:
            if not basis[name]:
                return spark.createDataFrame([], TABLES[name])
            return read_table(spark, root, name, basis[name]).join(dates, "trade_date", "left_semi")

        write_table(add_counts(stored(profile).filter("bars > 0"), changed_counts(stored(L.PRICES), fresh)), root, profile)
        L.upsert_prices(spark, root, fresh)

    _run(landed_stream(spark, schemas.INTRADAY_BARS, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return price_profile(read_table(spark, root, profile))
