"""Loads into the Parquet warehouse and the statistics snapshot.

Tables live under one warehouse root:

* ``dim_company`` -- the company dimension (type 1).
* ``fact_price_intraday`` -- partitioned by ``trade_date``.
* ``fact_cashflow_quarterly`` -- one column per line item.
* ``mv_price_intraday_stats`` -- the hourly snapshot.
* ``rejected_bars`` / ``rejected_statements`` -- quarantined input of all loads.
* ``_progress/<load id>`` -- trade dates a price load has committed.

``barlake.sources.warehouse`` stores every write as a new version, so a load
that dies keeps all earlier rows and readers never see half a write. Price
upserts bring new versions of the trade dates in the batch only.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from weakref import WeakSet

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import ntz_literal
from barlake.operators import cashflow as CF
from barlake.operators import companies as C
from barlake.operators import quality as Q
from barlake.operators.prices import FACT_COLUMNS, price_fact
from barlake.operators.reshape import melt_prices
from barlake.operators.stats import hourly_stats
from barlake.plans.common import DEFAULT_NOW, prepare
from barlake.session import new_run_dir
from barlake.sources import landing
from barlake.sources.warehouse import (
    changed_partitions,
    newest_version,
    note_versions,
    noted_versions,
    read_table,
    table_exists,
    table_location,
    write_table,
)

DIM = "dim_company"
PRICES = "fact_price_intraday"
CASH = "fact_cashflow_quarterly"
SNAPSHOT = "mv_price_intraday_stats"
#: Names the versions of the fact and the dimension that the snapshot shows.
SNAPSHOT_BASIS = "mv_price_intraday_stats_basis"
ALL_TABLES = (DIM, CASH, PRICES)


# ---------------------------------------------------------------- prices


def _merge_prices(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows win on (stock_sk, price_time), NULLs included; target rows elsewhere
    stay. Only the keys of the batch meet the target."""
    keys = ["stock_sk", "price_time"]
    others = target.select(*FACT_COLUMNS).join(batch.select(*keys), keys, "left_anti")
    return batch.select(*FACT_COLUMNS).unionByName(others)


#: What ``kept_batch`` has returned.
_kept: WeakSet = WeakSet()


def kept_batch(batch: DataFrame) -> DataFrame:
    """``batch`` written to a folder of its own and read back, for steps that read it
    more than once. Unlike with a checkpoint, each reads only the columns it needs.
    A batch that is already kept is not written again."""
    if batch in _kept:
        return batch
    path = new_run_dir(batch.sparkSession, "price-batch")
    batch.write.parquet(path)
    kept = batch.sparkSession.read.schema(batch.schema).parquet(path)
    _kept.add(kept)
    return kept


def _write_price_dates(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Upsert ``batch`` into the price fact, rewriting only its trade dates."""
    rows = batch
    if table_exists(spark, root, PRICES):
        dates = batch.select("trade_date").distinct()
        # The semi join on the partition column lets dynamic partition pruning
        # skip the fact's other dates.
        touched = read_table(spark, root, PRICES).join(F.broadcast(dates), "trade_date", "left_semi")
        rows = _merge_prices(touched, batch)
    write_price_rows(rows, root)


def write_price_rows(rows: DataFrame, root: str) -> None:
    """Replace the price fact's trade dates that ``rows`` holds by these rows."""
    ordered = _by_date(rows.select(*FACT_COLUMNS)).sortWithinPartitions("trade_date", "stock_sk", "price_time")
    write_table(ordered, root, PRICES)


def _by_date(rows: DataFrame) -> DataFrame:
    """Bring each trade date's rows together, large dates in several partitions,
    so that the files of a date follow its size and not the number of tasks."""
    return rows.hint("rebalance", F.col("trade_date"))


def _progress_location(root: str, load_id: str) -> str:
    return f"{table_location(root, '_progress')}/{load_id}"


def committed_dates(spark: SparkSession, root: str, load_id: str) -> dict[dt.date, tuple[int, int]]:
    """Trade dates the load ``load_id`` has committed, each with the number of
    rows and the checksum of what it committed last."""
    path = _progress_location(root, load_id)
    try:
        rows = spark.read.parquet(path).groupBy("trade_date").agg(F.max_by(F.struct("rows", "checksum"), "step")).collect()
    except AnalysisException:  # nothing committed yet
        return {}
    return {day: tuple(committed) for day, committed in rows}


def upsert_prices(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    load_id: str | None = None,
    dates_per_commit: int | None = None,
    on_commit: Callable[[list[dt.date]], None] | None = None,
) -> None:
    """Upsert a price-fact batch, committing trade dates in groups.

    With a ``load_id`` every committed group of dates is recorded under
    ``_progress``. Rerunning the load skips the dates whose rows are still the
    same, so a load that stopped anywhere completes without duplicates or gaps,
    and rows that arrived since are loaded. With progress tracking the batch is
    stored once so listing its dates and writing the groups do not
    recompute it; a plain upsert writes it in one pass.
    """
    if dates_per_commit is None and load_id is None:
        # A merge reads the batch twice (its dates and the join); a first
        # write into an empty table reads it once.
        if table_exists(spark, root, PRICES):
            batch = kept_batch(batch)
        _write_price_dates(spark, root, batch)
        return
    batch = kept_batch(batch)
    # Trade dates are a calendar-bounded list, not data. The load time differs
    # between reruns and is left out of the checksum.
    content = F.xxhash64(*[c for c in FACT_COLUMNS if c != "inserted_at"])
    found = {
        day: (rows, checksum)
        for day, rows, checksum in batch.groupBy("trade_date").agg(F.count(F.lit(1)), F.bit_xor(content)).collect()
    }
    done = committed_dates(spark, root, load_id) if load_id else {}
    todo = sorted(day for day in found if day is not None and found[day] != done.get(day))
    if None in found:
        todo.append(None)
    size = dates_per_commit or max(1, len(todo))
    for i in range(0, len(todo), size):
        group = todo[i : i + size]
        wanted = F.col("trade_date").isin([day for day in group if day is not None])
        if None in group:
            wanted = F.coalesce(wanted, F.lit(True))
        _write_price_dates(spark, root, batch.filter(wanted))
        if load_id:
            step = time.time_ns()
            spark.createDataFrame(
                [(step, day, *found[day]) for day in group], "step long, trade_date date, rows long, checksum long"
            ).write.mode("append").parquet(_progress_location(root, load_id))
        if on_commit:
            on_commit(group)


def _keep_rejected_bars(spark: SparkSession, root: str, rejected: DataFrame) -> None:
    """Add a load's rejects to those of earlier loads; a landed row that is
    rejected again by a repeated load is stored once."""
    if table_exists(spark, root, "rejected_bars"):
        stored = read_table(spark, root, "rejected_bars").select(*[F.col(c).alias(f"stored_{c}") for c in ("ticker", "_seq")])
        same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in ("ticker", "_seq")]
        rejected = rejected.join(stored, same[0] & same[1], "left_anti")
    write_table(rejected.withColumn("load", F.lit(uuid.uuid4().hex)), root, "rejected_bars")


def rejected_bars_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store the landed bars that a load cannot use in a new warehouse and return them."""
    root = _warehouse(spark)
    bars, dim = landing.read_intraday_bars(spark, landing_root), landing.read_dim_company(spark, landing_root)
    _keep_rejected_bars(spark, root, Q.rejected_bars(bars, dim))
    return read_table(spark, root, "rejected_bars")


def load_prices(
    spark: SparkSession,
    bars: DataFrame,
    dim: DataFrame,
    root: str,
    now: dt.datetime,
    load_id: str | None = None,
    dates_per_commit: int | None = None,
    on_commit: Callable[[list[dt.date]], None] | None = None,
) -> DataFrame:
    """Load landed long bars into the price fact and quarantine rejects.

    Returns the fact as stored afterwards.
    """
    prepare(spark)
    landing.validate_landed(bars, schemas.INTRADAY_BARS, "intraday_bars")
    _keep_rejected_bars(spark, root, Q.rejected_bars(bars, dim))
    upsert_prices(spark, root, price_fact(bars, dim, now), load_id, dates_per_commit, on_commit)
    return read_table(spark, root, PRICES)


def load_panel_prices(spark: SparkSession, panels: DataFrame, dim: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Melt wide watchlist panels and load them like long bars."""
    prepare(spark)
    long = melt_prices(panels, drop_empty=True)
    upsert_prices(spark, root, price_fact(long, dim, now))
    return read_table(spark, root, PRICES)


def seq_batches(bars: DataFrame, boundaries: Iterable[int]) -> list[DataFrame]:
    """Cut bars into consecutive arrival batches at the given _seq values:
    [-inf, b1), [b1, b2), ..., [bn, +inf)."""
    cuts = sorted(set(boundaries))
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_seq") >= lo)
        if hi is not None:
            cond = cond & (F.col("_seq") < hi)
        out.append(bars.filter(cond))
    return out


def incremental_price_loads(
    spark: SparkSession,
    bars: DataFrame,
    dim: DataFrame,
    root: str,
    boundaries: Iterable[int],
    nows: list[dt.datetime],
) -> DataFrame:
    """Apply bars as successive arrival batches; batch i is stamped nows[i]."""
    prepare(spark)
    batches = seq_batches(bars, boundaries)
    if len(nows) != len(batches):
        raise ValueError(f"need {len(batches)} load times, got {len(nows)}")
    for batch, now in zip(batches, nows):
        upsert_prices(spark, root, price_fact(batch, dim, now))
    return read_table(spark, root, PRICES)


# ------------------------------------------------------------- companies


def current_dim(spark: SparkSession, root: str, seed: DataFrame | None = None) -> DataFrame:
    """The warehouse dimension, seeded from ``seed`` when the root has none."""
    if not table_exists(spark, root, DIM):
        if seed is None:
            raise ValueError(f"no {DIM} under {root} and no seed given")
        write_table(seed.select(*schemas.field_names(schemas.DIM_COMPANY)), root, DIM)
    return read_table(spark, root, DIM)


def load_companies(spark: SparkSession, profiles: DataFrame, root: str, now: dt.datetime, seed: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert of landed profiles into the warehouse dimension."""
    prepare(spark)
    landing.validate_landed(profiles, schemas.COMPANY_PROFILES, "company_profiles")
    dim = current_dim(spark, root, seed)
    write_table(C.upsert_companies(dim, profiles, now), root, DIM)
    return read_table(spark, root, DIM)


# ------------------------------------------------------------ cash flows


def _merge_cash(target: DataFrame, cells: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert cells into the wide fact on (stock_sk, fiscal_date).

    Only cells that the batch holds overwrite, NULL amounts included; all
    others keep their value. New items become columns, inserts are stamped
    ``now`` and updates keep their stamp."""
    keys = ["stock_sk", "fiscal_date"]
    fixed = {"cash_flow_sk", "stock_sk", "fiscal_date", "stock_symbol", "inserted_at"}
    stored = [c for c in target.columns if c not in fixed]
    # Line items are a short vendor list, so a quarter's cells are a small map.
    batch = cells.groupBy(*keys, "stock_symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("line_item", "amount"))).alias("held")
    )
    joined = target.withColumn("stored", F.lit(True)).alias("t").join(batch.alias("b"), keys, "full_outer")

    def item(c: str):
        before = F.col(f"t.`{c}`") if c in stored else F.lit(None)
        return F.when(F.map_contains_key("held", c), F.col("held")[c]).otherwise(before).alias(c)

    return joined.select(
        F.coalesce("cash_flow_sk", CF.cash_flow_key()).alias("cash_flow_sk"),
        *keys,
        F.coalesce("t.stock_symbol", "b.stock_symbol").alias("stock_symbol"),
        *[item(c) for c in sorted({*stored, *CF.line_items(cells)})],
        F.when(F.col("stored"), F.col("inserted_at")).otherwise(ntz_literal(now)).alias("inserted_at"),
    )


def keep_rejected_statements(spark: SparkSession, root: str, statements: DataFrame, dim: DataFrame) -> None:
    """Add a load's unmatched symbols to those of earlier loads, the latest of each, and
    its cells that the fact cannot hold to ``rejected_cash_flow_cells``."""
    rejected = CF.rejected_statements(statements, dim)
    if table_exists(spark, root, "rejected_statements"):
        stored = read_table(spark, root, "rejected_statements")
        rejected = rejected.unionByName(stored.join(rejected.select("stock_symbol"), "stock_symbol", "left_anti"))
    write_table(rejected, root, "rejected_statements")
    cells = CF.rejected_cells(statements)
    if not cells.isEmpty():
        if table_exists(spark, root, "rejected_cash_flow_cells"):
            cells = cells.unionByName(read_table(spark, root, "rejected_cash_flow_cells"))
        write_table(cells.distinct(), root, "rejected_cash_flow_cells")


def load_cash_flows(spark: SparkSession, statements: DataFrame, dim: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Pivot landed statements to the wide fact and upsert them; symbols that
    match no company go to ``rejected_statements``."""
    prepare(spark)
    landing.validate_landed(statements, schemas.CASH_FLOW_STATEMENTS, "cash_flow_statements")
    keep_rejected_statements(spark, root, statements, dim)
    upsert_cash_flows(spark, root, CF.cash_flow_cells(statements, dim), now)
    return read_table(spark, root, CASH)


def upsert_cash_flows(spark: SparkSession, root: str, cells: DataFrame, now: dt.datetime) -> None:
    """Upsert cells into the wide fact, a new column for each new line item."""
    if table_exists(spark, root, CASH):
        fact = _merge_cash(read_table(spark, root, CASH), cells, now)
    else:
        fact = CF.cash_flow_fact(cells, now)
    write_table(fact, root, CASH)


# ------------------------------------------------------------- warehouse


@dataclass
class LoadResult:
    counts: DataFrame
    rejected_bars: DataFrame | None
    rejected_statements: DataFrame | None


def load_warehouse(
    spark: SparkSession,
    landing_root: str,
    root: str,
    now: dt.datetime = DEFAULT_NOW,
    tables: Iterable[str] = ALL_TABLES,
) -> LoadResult:
    """The whole load, parent first: companies, then cash flows and prices
    resolved against the updated dimension. Landed schemas are validated
    before anything is written. Returns rows per written table and the
    rejects of both facts."""
    prepare(spark)
    tables = [t for t in ALL_TABLES if t in set(tables)]
    profiles = landing.read_company_profiles(spark, landing_root)
    statements = landing.read_cash_flow_statements(spark, landing_root)
    bars = landing.read_intraday_bars(spark, landing_root)
    seed = landing.read_dim_company(spark, landing_root)
    for df, schema, name in (
        (profiles, schemas.COMPANY_PROFILES, "company_profiles"),
        (statements, schemas.CASH_FLOW_STATEMENTS, "cash_flow_statements"),
        (bars, schemas.INTRADAY_BARS, "intraday_bars"),
        (seed, schemas.DIM_COMPANY, "dim_company"),
    ):
        landing.validate_landed(df, schema, name)

    if DIM in tables:
        dim = load_companies(spark, profiles, root, now, seed=seed)
    else:
        dim = current_dim(spark, root, seed)
    if CASH in tables:
        load_cash_flows(spark, statements, dim, root, now)
    if PRICES in tables:
        load_prices(spark, bars, dim, root, now)

    counts = None
    for name in tables:
        part = read_table(spark, root, name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    rb = read_table(spark, root, "rejected_bars") if PRICES in tables else None
    rs = read_table(spark, root, "rejected_statements") if CASH in tables else None
    return LoadResult(counts, rb, rs)


# -------------------------------------------------------------- snapshot


def _write_snapshot(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Compute the snapshot, or only the rows of the trade dates ``dates`` and take
    the others as stored. The basis is noted last: a run that dies before that
    makes the next refresh do the same dates again."""
    basis = {name: newest_version(spark, root, name) for name in (PRICES, DIM)}
    fact, dim = (read_table(spark, root, name, version) for name, version in basis.items())
    if dates is None:
        stats = hourly_stats(fact, dim)
    else:
        fresh = hourly_stats(fact.filter(F.col("trade_date").isin([dt.date.fromisoformat(d) for d in dates])), dim)
        touched = F.coalesce(F.substring("price_hour", 1, 10).isin(dates), F.lit(False))
        stats = read_table(spark, root, SNAPSHOT).filter(~touched).unionByName(fresh)
    write_table(stats, root, SNAPSHOT)
    note_versions(spark, root, SNAPSHOT_BASIS, basis)
    return read_table(spark, root, SNAPSHOT)


def build_stats(spark: SparkSession, root: str) -> DataFrame:
    """Compute the hourly statistics from the warehouse and store them as the
    snapshot; building over an existing snapshot is an error."""
    prepare(spark)
    if table_exists(spark, root, SNAPSHOT):
        raise FileExistsError(f"{SNAPSHOT} already exists under {root}")
    return _write_snapshot(spark, root)


def refresh_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the snapshot by one computed in full from the current fact."""
    prepare(spark)
    if not table_exists(spark, root, SNAPSHOT):
        raise ValueError(f"no {SNAPSHOT} under {root} to refresh")
    return _write_snapshot(spark, root)


def refresh_changed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bring the snapshot up to date by recomputing only the trade dates that price
    loads have written since it was made; without such dates nothing is written.

    Names come from the dimension, so a newer dimension means a full refresh."""
    prepare(spark)
    basis = noted_versions(spark, root, SNAPSHOT_BASIS)
    if not table_exists(spark, root, SNAPSHOT) or basis.get(DIM) != newest_version(spark, root, DIM):
        return refresh_stats(spark, root)
    dates = changed_partitions(spark, root, PRICES, since=basis[PRICES])
    return _write_snapshot(spark, root, dates) if dates else read_table(spark, root, SNAPSHOT)


# ------------------------------------------------- jobs over a landing root


def _warehouse(spark: SparkSession) -> str:
    prepare(spark)
    return new_run_dir(spark, "warehouse")


def load_prices_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the landed bars into an empty price fact in a new warehouse."""
    root = _warehouse(spark)
    return load_prices(
        spark,
        landing.read_intraday_bars(spark, landing_root),
        landing.read_dim_company(spark, landing_root),
        root,
        DEFAULT_NOW,
    )


def price_load_balance_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the landed bars into a new warehouse and account for each of them."""
    fact = load_prices_job(spark, landing_root)
    bars, dim = landing.read_intraday_bars(spark, landing_root), landing.read_dim_company(spark, landing_root)
    return Q.price_load_balance(bars, dim, fact).drop("expected_rows")


def load_panel_prices_job(spark: SparkSession, landing_root: str) -> DataFrame:
    root = _warehouse(spark)
    return load_panel_prices(
        spark,
        landing.read_watchlist_panels(spark, landing_root),
        landing.read_dim_company(spark, landing_root),
        root,
        DEFAULT_NOW,
    )


def load_companies_job(spark: SparkSession, landing_root: str) -> DataFrame:
    root = _warehouse(spark)
    return load_companies(
        spark,
        landing.read_company_profiles(spark, landing_root),
        root,
        DEFAULT_NOW,
        seed=landing.read_dim_company(spark, landing_root),
    )


def load_cash_flows_job(spark: SparkSession, landing_root: str) -> DataFrame:
    root = _warehouse(spark)
    return load_cash_flows(
        spark,
        landing.read_cash_flow_statements(spark, landing_root),
        landing.read_dim_company(spark, landing_root),
        root,
        DEFAULT_NOW,
    )


def load_warehouse_job(spark: SparkSession, landing_root: str) -> DataFrame:
    return load_warehouse(spark, landing_root, _warehouse(spark)).counts


def incremental_price_loads_job(spark: SparkSession, landing_root: str, batches: int = 4) -> DataFrame:
    """Load the landed bars in ``batches`` arrival batches cut at _seq
    quantiles, each stamped one hour after the previous."""
    root = _warehouse(spark)
    bars = landing.read_intraday_bars(spark, landing_root)
    probs = [i / batches for i in range(1, batches)]
    cuts = sorted({int(x) for x in bars.approxQuantile("_seq", probs, 0.001)})
    nows = [DEFAULT_NOW + dt.timedelta(hours=i) for i in range(len(cuts) + 1)]
    return incremental_price_loads(spark, bars, landing.read_dim_company(spark, landing_root), root, cuts, nows)


def build_hourly_stats_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the landed bars against the landed dimension into a new warehouse
    and build the snapshot from it."""
    root = _warehouse(spark)
    dim = current_dim(spark, root, landing.read_dim_company(spark, landing_root))
    load_prices(spark, landing.read_intraday_bars(spark, landing_root), dim, root, DEFAULT_NOW)
    return build_stats(spark, root)


def company_history_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Write the profile version history next to the dimension and return it."""
    root = _warehouse(spark)
    history = C.company_history(landing.read_company_profiles(spark, landing_root))
    write_table(history, root, "company_history")
    return read_table(spark, root, "company_history")
