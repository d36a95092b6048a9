"""Streaming loads over small hand-built arrivals: late bars, revisions,
empty bars, a stop and a restart from the checkpoint.

The tickers, prices and company names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.price_profile import stats_of_profile
from barlake.operators.prices import price_fact
from barlake.operators.stats import hourly_stats
from barlake.plans import loads as L
from barlake.session import new_run_dir
from barlake.sources.warehouse import read_table
from barlake.streaming import upserts as U

T0 = dt.datetime(2026, 2, 2, 10, 0, 0)
NAN = float("nan")


def _bar(seconds, ticker, open_, seq, close=None, volume=100.0):
    t = T0 + dt.timedelta(seconds=seconds)
    return (t, ticker, open_, open_ + 1, open_ - 1, open_ if close is None else close, volume, 0.0, 0.0, seq)


def _empty_bar(seconds, ticker, seq):
    return (T0 + dt.timedelta(seconds=seconds), ticker, None, None, None, None, None, None, None, seq)


def _dim(spark, case=str.upper):
    rows = [
        (1, case("AAA"), "alpha", None, None, None, None, None, None, None, "tech", "technology", T0),
        (2, case("BBB"), "beta", None, None, None, None, None, None, None, "bank", "financial", T0),
    ]
    return spark.createDataFrame(rows, schemas.DIM_COMPANY)


# Arrival files, oldest first. The second file holds a late bar older than
# everything before it, a revision of an earlier bar, an all-empty bar, a NaN
# open and a ticker no company has.
ARRIVALS = [
    [_bar(0.4, "AAA", 10.0, 1), _bar(60, "AAA", 11.0, 2), _bar(0, "bbb", 20.0, 3), _bar(3600, "AAA", 12.0, 4)],
    [_bar(-60, "AAA", 9.0, 5), _bar(0, "AAA", 10.5, 6), _empty_bar(60, "AAA", 7), _bar(120, "BBB", NAN, 8),
     _bar(0, "ZZZ", 1.0, 9)],
    [_bar(3600, "AAA", 12.5, 10), _bar(1800, "BBB", 21.0, 11)],
]


def _land(spark, folder, index, rows, schema=schemas.INTRADAY_BARS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/c{index:05d}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


FACT_VALUES = ["stock_sk", "price_time", "open_price", "high_price", "low_price", "close_price", "volume",
               "dividends", "stock_splits", "trade_date"]


def test_price_stream_with_restart_equals_batch_load(spark):
    dim = _dim(spark)
    source = new_run_dir(spark, "arrivals")
    root = new_run_dir(spark, "w")
    checkpoint = new_run_dir(spark, "ckpt")
    _land(spark, source, 0, ARRIVALS[0])
    U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    for i, rows in enumerate(ARRIVALS[1:], start=1):
        _land(spark, source, i, rows)
    out = U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint)

    everything = spark.createDataFrame([r for rows in ARRIVALS for r in rows], schemas.INTRADAY_BARS)
    expected = price_fact(everything, dim, T0)
    assert _rows(out, FACT_VALUES) == _rows(expected, FACT_VALUES)
    assert out.groupBy("stock_sk", "price_time").count().filter("count > 1").count() == 0
    # The 10:00:00 bar of AAA was last written by the second micro-batch, the
    # 11:00 bar by the third; the 10:01 bar kept its first version.
    stamps = {(r.stock_sk, r.price_time): r.inserted_at for r in out.collect()}
    assert stamps[(1, T0)] == U.batch_time(1)
    assert stamps[(1, T0 + dt.timedelta(hours=1))] == U.batch_time(2)
    assert stamps[(1, T0 + dt.timedelta(seconds=60))] == U.batch_time(0)

    # Replaying with nothing new changes nothing.
    again = U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    assert _rows(again, FACT_VALUES + ["inserted_at"]) == _rows(out, FACT_VALUES + ["inserted_at"])


def test_latest_bar_stream_ignores_older_late_bars_and_takes_revisions(spark):
    dim = _dim(spark)
    source = new_run_dir(spark, "arrivals")
    root = new_run_dir(spark, "w")
    checkpoint = new_run_dir(spark, "ckpt")
    for i, rows in enumerate(ARRIVALS[:2]):
        _land(spark, source, i, rows)
    U.stream_latest_bar(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    _land(spark, source, 2, ARRIVALS[2])
    out = U.stream_latest_bar(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    got = {r.stock_sk: (r.price_time, float(r.open_price) if r.open_price is not None else None) for r in out.collect()}
    # AAA: the 11:00 bar revised to 12.5 in the last file; the late 09:59 bar
    # never displaces it. BBB: 10:30 is its newest bar.
    assert got == {1: (T0 + dt.timedelta(hours=1), 12.5), 2: (T0 + dt.timedelta(minutes=30), 21.0)}


def test_hourly_stats_stream_equals_batch_statistics(spark):
    dim = _dim(spark)
    source = new_run_dir(spark, "arrivals")
    root = new_run_dir(spark, "w")
    for i, rows in enumerate(ARRIVALS):
        _land(spark, source, i, rows)
    out = U.stream_hourly_stats(spark, f"{source}/*/*.parquet", dim, root, new_run_dir(spark, "ckpt"))
    everything = spark.createDataFrame([r for rows in ARRIVALS for r in rows], schemas.INTRADAY_BARS)
    expected = hourly_stats(price_fact(everything, dim, T0), dim)
    cols = schemas.field_names(schemas.HOURLY_STATS)
    assert _rows(out, cols) == _rows(expected, cols)


def _profile(symbol, name, seq, sector="technology"):
    return (symbol, name, "1 main st", "springfield", "il", "00000", "united states", "555-0100",
            "https://example.invalid", "software", sector, seq)


def test_company_stream_keeps_the_largest_seq_across_batches(spark):
    # The dimension stores cleaned, lower-case symbols.
    seed = _dim(spark, str.lower)
    source = new_run_dir(spark, "arrivals")
    root = new_run_dir(spark, "w")
    # The newer AAA profile (seq 10) lands first; the older one (seq 5) lands
    # later and must lose. CCC is a new company and gets a fresh key.
    files = [
        [_profile("AAA", "Alpha Renamed", 10)],
        [_profile("aaa", "Alpha Old", 5), _profile("CCC", "", 6), _profile("BBB", "Beta", 7, sector="")],
    ]
    for i, rows in enumerate(files):
        _land(spark, source, i, rows, schemas.COMPANY_PROFILES)
    out = U.stream_company_upsert(spark, f"{source}/*/*.parquet", seed, root, new_run_dir(spark, "ckpt"))
    rows = {r.stock_symbol: r for r in out.collect()}
    assert sorted(rows) == ["aaa", "bbb", "ccc"]
    assert rows["aaa"].company_name == "alpha renamed"
    assert rows["aaa"].stock_sk == 1 and rows["bbb"].stock_sk == 2
    assert rows["bbb"].sector is None
    assert rows["ccc"].stock_sk > 2 and rows["ccc"].company_name is None

    batch = L.load_companies(
        spark,
        spark.createDataFrame([r for rs in files for r in rs], schemas.COMPANY_PROFILES),
        new_run_dir(spark, "w"),
        T0,
        seed=seed,
    )
    attrs = ["stock_symbol", *schemas.COMPANY_ATTRIBUTES]
    assert _rows(out, attrs) == _rows(batch, attrs)


def test_stream_resumes_after_a_lost_checkpoint_copy(spark):
    """A restart from a copy of the checkpoint taken mid-stream replays the
    uncommitted batches and still ends with one row per key."""
    dim = _dim(spark)
    source = new_run_dir(spark, "arrivals")
    root = new_run_dir(spark, "w")
    checkpoint = new_run_dir(spark, "ckpt")
    _land(spark, source, 0, ARRIVALS[0])
    U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    saved = new_run_dir(spark, "ckpt-copy")
    shutil.copytree(checkpoint, saved)
    for i, rows in enumerate(ARRIVALS[1:], start=1):
        _land(spark, source, i, rows)
    U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    # Going back to the older checkpoint replays batches 1 and 2 into the
    # same tables: the writes are idempotent per batch.
    out = U.stream_price_upsert(spark, f"{source}/*/*.parquet", dim, root, saved)
    everything = spark.createDataFrame([r for rows in ARRIVALS for r in rows], schemas.INTRADAY_BARS)
    assert _rows(out, FACT_VALUES) == _rows(price_fact(everything, dim, T0), FACT_VALUES)
    assert out.groupBy("stock_sk", "price_time").count().filter(F.col("count") > 1).count() == 0


def _counted(fact):
    """The profile of a fact, counted row by row."""
    found = defaultdict(list)
    for r in fact.filter("open_price IS NOT NULL").collect():
        found[r.stock_sk, r.price_time.replace(minute=0, second=0), r.open_price].append(r.volume)
    volumes = {k: [v for v in vs if v is not None] for k, vs in found.items()}
    return sorted((*k, len(vs), sum(volumes[k]) if volumes[k] else None) for k, vs in found.items())


PROFILE = ["stock_sk", "hour", "open_price", "bars", "volume"]


def test_price_profile_stream_stopped_between_its_two_writes(spark, monkeypatch):
    dim = _dim(spark)
    day = 86400
    # Prices that several bars share, one of them without a volume; then revisions, one
    # of which leaves a whole day without a price, and a late bar.
    arrivals = [
        [_bar(0, "AAA", 10.0, 1), _bar(60, "AAA", 10.0, 2, volume=NAN), _bar(120, "AAA", 11.0, 3), _bar(day, "AAA", 9.0, 4)],
        [_bar(120, "AAA", 10.0, 5, volume=7.0), _bar(day, "AAA", NAN, 6), _bar(5, "BBB", 3.0, 7, volume=NAN)],
        [_bar(180, "AAA", 12.0, 8), _bar(0, "AAA", 12.0, 9), _bar(-7200, "BBB", 3.0, 10)],
    ]
    source, root, checkpoint = (new_run_dir(spark, x) for x in ("arrivals", "w", "ckpt"))
    run = lambda: U.stream_price_profile(spark, f"{source}/*/*.parquet", dim, root, checkpoint)
    upsert = L.upsert_prices
    for i, rows in enumerate(arrivals):
        _land(spark, source, i, rows)

        def stop(*args, before=i % 2 == 0):
            if not before:
                upsert(*args)
            raise RuntimeError("stopped")

        # The batch stops before or after the fact is written, and is then applied again.
        monkeypatch.setattr(L, "upsert_prices", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
        monkeypatch.setattr(L, "upsert_prices", upsert)
        out = run()
        landed = spark.createDataFrame([r for rows in arrivals[: i + 1] for r in rows], schemas.INTRADAY_BARS)
        assert _rows(out, PROFILE) == _counted(price_fact(landed, dim, T0))

    stats = stats_of_profile(read_table(spark, root, "price_profile"), dim)
    cols = schemas.field_names(schemas.HOURLY_STATS)
    assert _rows(stats, cols) == _rows(hourly_stats(read_table(spark, root, L.PRICES), dim).filter("avg_open IS NOT NULL"), cols)


def test_price_profile_of_a_fact_loaded_before(spark):
    dim = _dim(spark)
    source, root = new_run_dir(spark, "arrivals"), new_run_dir(spark, "w")
    L.upsert_prices(spark, root, price_fact(spark.createDataFrame(ARRIVALS[0], schemas.INTRADAY_BARS), dim, T0))
    _land(spark, source, 0, ARRIVALS[1])
    out = U.stream_price_profile(spark, f"{source}/*/*.parquet", dim, root, new_run_dir(spark, "ckpt"))
    assert _rows(out, PROFILE) == _counted(read_table(spark, root, L.PRICES))
