"""Loads into the warehouse: upsert laws, partition rewrites, snapshots."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barlake.operators.prices import price_fact
from barlake.plans import duckdb_sql as SQL
from barlake.plans import loads as L
from barlake.session import new_run_dir
from barlake.sources import landing
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark

NOW = dt.datetime(2026, 3, 2)
FACT_KEYS = ["stock_sk", "price_time"]
VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "dividends", "stock_splits", "trade_date"]


def _inputs(spark, sf_dir):
    return landing.read_intraday_bars(spark, sf_dir), landing.read_dim_company(spark, sf_dir)


def _as_set(df, cols):
    return set(tuple(r) for r in df.select(*cols).collect())


def test_load_prices_matches_duckdb(spark, sf_dir):
    df = L.load_prices_job(spark, sf_dir)
    expected = duck(sf_dir, SQL.PRICE_FACT_SQL)
    cols = df.columns
    assert list(expected.columns) == cols
    assert_same_rows(rows_of_spark(df, cols), rows_of_pandas(expected, cols), 2)


def test_rerun_and_incremental_equal_one_load(spark, sf_dir):
    bars, dim = _inputs(spark, sf_dir)
    once = L.load_prices(spark, bars, dim, new_run_dir(spark, "w"), NOW)
    root = new_run_dir(spark, "w")
    L.load_prices(spark, bars, dim, root, NOW)
    twice = L.load_prices(spark, bars, dim, root, NOW)
    assert _as_set(once, FACT_KEYS + VALUES) == _as_set(twice, FACT_KEYS + VALUES)
    seqs = sorted(r[0] for r in bars.select("_seq").distinct().collect())
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    nows = [NOW, NOW + dt.timedelta(hours=1), NOW + dt.timedelta(hours=2)]
    inc = L.incremental_price_loads(spark, bars, dim, new_run_dir(spark, "w"), cuts, nows)
    assert _as_set(once, FACT_KEYS + VALUES) == _as_set(inc, FACT_KEYS + VALUES)
    assert inc.groupBy(*FACT_KEYS).count().filter("count > 1").count() == 0


def _files_by_date(fact):
    files = defaultdict(set)
    for path in fact.inputFiles():
        files[path.split("/")[-2]].add(path)
    return files


def test_upsert_rewrites_only_batch_dates(spark, sf_dir):
    bars, dim = _inputs(spark, sf_dir)
    root = new_run_dir(spark, "w")
    L.load_prices(spark, bars, dim, root, NOW)
    before = _files_by_date(L.read_table(spark, root, L.PRICES))
    one_day = bars.filter(F.to_date("bar_time") == F.lit("2026-02-10").cast("date"))
    L.load_prices(spark, one_day, dim, root, NOW + dt.timedelta(days=1))
    after = _files_by_date(L.read_table(spark, root, L.PRICES))
    assert len(before) > 1 and after.keys() == before.keys()
    for d, files in before.items():
        assert (after[d] != files) == (d == "trade_date=2026-02-10")
    fact = L.read_table(spark, root, L.PRICES)
    stamped = fact.filter(F.col("inserted_at") > F.lit(NOW)).select("trade_date").distinct().collect()
    assert [r[0] for r in stamped] == [dt.date(2026, 2, 10)]


def test_resume_after_stop_equals_full_load(spark, sf_dir):
    bars, dim = _inputs(spark, sf_dir)
    full = L.load_prices(spark, bars, dim, new_run_dir(spark, "w"), NOW)
    root = new_run_dir(spark, "w")

    class Stop(Exception):
        pass

    def stop(_):
        raise Stop()

    with pytest.raises(Stop):
        L.load_prices(spark, bars, dim, root, NOW, load_id="x", dates_per_commit=7, on_commit=stop)
    assert len(L.committed_dates(spark, root, "x")) == 7
    resumed = L.load_prices(spark, bars, dim, root, NOW, load_id="x", dates_per_commit=7)
    assert _as_set(full, L.FACT_COLUMNS) == _as_set(resumed, L.FACT_COLUMNS)
    again = L.load_prices(spark, bars, dim, root, NOW, load_id="x", dates_per_commit=7)
    assert _as_set(full, L.FACT_COLUMNS) == _as_set(again, L.FACT_COLUMNS)


def test_build_fails_when_snapshot_exists_and_refresh_replaces(spark, sf_dir):
    bars, dim = _inputs(spark, sf_dir)
    root = new_run_dir(spark, "w")
    L.current_dim(spark, root, dim)
    early = bars.filter(F.to_date("bar_time") < F.lit("2026-02-15").cast("date"))
    L.load_prices(spark, early, dim, root, NOW)
    built = L.build_stats(spark, root)
    n_built = built.count()
    with pytest.raises(FileExistsError):
        L.build_stats(spark, root)
    L.load_prices(spark, bars, dim, root, NOW)
    assert L.read_table(spark, root, L.SNAPSHOT).count() == n_built
    refreshed = L.refresh_stats(spark, root)
    expected = duck(sf_dir, SQL.HOURLY_STATS_SQL)
    cols = refreshed.columns
    assert_same_rows(rows_of_spark(refreshed, cols), rows_of_pandas(expected, cols), 3)
    again = L.refresh_stats(spark, root)
    assert _as_set(again, cols) == _as_set(refreshed, cols)


def test_company_load_is_type1_and_idempotent(spark, sf_dir):
    profiles = landing.read_company_profiles(spark, sf_dir)
    seed = landing.read_dim_company(spark, sf_dir)
    root = new_run_dir(spark, "w")
    out = L.load_companies(spark, profiles, root, NOW, seed=seed)
    first = _as_set(out, out.columns)
    old = {r.stock_symbol: r.stock_sk for r in seed.collect()}
    rows = {r.stock_symbol: r for r in out.collect()}
    assert len(rows) == len(first)
    top = max(old.values())
    for sym, sk in old.items():
        assert rows[sym].stock_sk == sk
    new = [r for s, r in rows.items() if s not in old]
    assert new and all(r.stock_sk > top for r in new)
    assert len({r.stock_sk for r in rows.values()}) == len(rows)
    again = L.load_companies(spark, profiles, root, NOW)
    assert _as_set(again, again.columns) == first


def test_cash_flow_upsert_keeps_absent_items_and_adds_new(spark):
    dim = spark.createDataFrame(
        [(1, "aaa", None, None, None, None, None, None, None, None, None, None, NOW)],
        landing.schemas.DIM_COMPANY,
    )
    first = spark.createDataFrame(
        [("AAA", "X", {"2024-03-31": 1.0}, 1), ("AAA", "Y", {"2024-03-31": 2.0}, 2)],
        landing.schemas.CASH_FLOW_STATEMENTS,
    )
    later = spark.createDataFrame(
        [("aaa", "Y", {"2024-03-31": float("nan")}, 3), ("aaa", "Z", {"2024-03-31": 5.0}, 4),
         ("zzz", "Z", {"2024-03-31": 5.0}, 5)],
        landing.schemas.CASH_FLOW_STATEMENTS,
    )
    root = new_run_dir(spark, "w")
    L.load_cash_flows(spark, first, dim, root, NOW)
    out = L.load_cash_flows(spark, later, dim, root, NOW + dt.timedelta(days=1)).collect()
    assert len(out) == 1
    r = out[0]
    assert float(r.X) == 1.0 and r.Y is None and float(r.Z) == 5.0
    assert r.inserted_at == NOW
    rejects = L.read_table(spark, root, "rejected_statements").collect()
    assert [x.stock_symbol for x in rejects] == ["zzz"]


def test_files_of_a_date_follow_its_size(spark, tmp_path):
    """Many small tasks that each hold every date still give one small file a date."""
    rows = [(i, i % 4) for i in range(400)]
    batch = spark.createDataFrame(rows, "stock_sk long, day int").repartition(16).selectExpr(
        "stock_sk", "timestamp_ntz'2026-02-02 09:30:00' + make_dt_interval(day) as price_time",
        "date'2026-02-02' + day as trade_date",
    )
    L._by_date(batch).write.partitionBy("trade_date").parquet(str(tmp_path / "fact"))
    assert len(list((tmp_path / "fact").glob("trade_date=*/*.parquet"))) == 4


def _company(sk, symbol):
    return (sk, symbol, *[None] * 10, NOW)


def _bar(minute, ticker, seq, price=10.0):
    return (dt.datetime(2026, 2, 2, 9, 30 + minute), ticker, *[price] * 4, 100.0, 0.0, 0.0, seq)


def _small(spark, *bars):
    dim = spark.createDataFrame([_company(1, "aaa"), _company(2, "bbb")], landing.schemas.DIM_COMPANY)
    return spark.createDataFrame(bars, landing.schemas.INTRADAY_BARS), dim


def test_a_write_that_dies_keeps_the_table(spark):
    root = new_run_dir(spark, "w")
    bars, dim = _small(spark, _bar(0, "AAA", 1))
    L.current_dim(spark, root, dim)
    L.load_prices(spark, bars, dim, root, NOW)
    companies = L.read_table(spark, root, L.DIM)
    with pytest.raises(Exception, match="lost"):
        L.write_table(companies.withColumn("sector", F.raise_error(F.lit("lost")).cast("string")), root, L.DIM)
    prices = L.read_table(spark, root, L.PRICES)
    with pytest.raises(Exception, match="lost"):
        L.write_table(prices.withColumn("volume", F.raise_error(F.lit("lost")).cast("long")), root, L.PRICES)
    assert _as_set(L.read_table(spark, root, L.DIM), ["stock_sk", "stock_symbol"]) == {(1, "aaa"), (2, "bbb")}
    assert L.read_table(spark, root, L.PRICES).count() == 1
    more, _ = _small(spark, _bar(1, "BBB", 2))
    assert L.load_prices(spark, more, dim, root, NOW).count() == 2


def test_snapshot_of_an_empty_fact_is_empty_and_refresh_leaves_one_version(spark):
    root = new_run_dir(spark, "w")
    bars, dim = _small(spark, _bar(0, "AAA", 1))
    L.current_dim(spark, root, dim)
    L.load_prices(spark, bars.limit(0), dim, root, NOW)
    assert L.build_stats(spark, root).count() == 0
    L.load_prices(spark, bars, dim, root, NOW)
    for _ in range(2):
        L.refresh_stats(spark, root)
    stored = L.read_table(spark, root, L.SNAPSHOT)
    assert stored.columns == landing.schemas.field_names(landing.schemas.HOURLY_STATS) and stored.count() == 1


def test_rejects_of_all_loads_are_kept_once(spark):
    root = new_run_dir(spark, "w")
    unknown, dim = _small(spark, _bar(0, "ZZZ", 1), _bar(0, "ZZZ", 1))
    too_large, _ = _small(spark, _bar(0, "AAA", 2, 1e13), _bar(0, "AAA", 1))
    for batch in (unknown, too_large, unknown):
        fact = L.load_prices(spark, batch, dim, root, NOW)
    rejects = sorted((r._seq, r.reason) for r in L.read_table(spark, root, "rejected_bars").collect())
    assert rejects == [(1, "unknown_ticker"), (1, "unknown_ticker"), (2, "out_of_range")]
    assert [r.open_price for r in fact.collect()] == [Decimal(10)]


def test_repeated_load_takes_rows_that_arrived_since(spark):
    root = new_run_dir(spark, "w")
    bars, dim = _small(spark, _bar(0, "AAA", 1), _bar(1, "AAA", 2))
    assert L.load_prices(spark, bars.filter("_seq = 1"), dim, root, NOW, load_id="x").count() == 1
    assert L.load_prices(spark, bars, dim, root, NOW, load_id="x").count() == 2


def test_cash_flow_batches_of_several_companies_equal_one_load(spark):
    _, dim = _small(spark)
    day = "2024-03-31"
    rows = [("aaa", "X", {day: 1.0}, 1), ("aaa", "Y", {day: 2.0}, 2), ("bbb", "X", {day: 3.0}, 3),
            ("aaa", "Y", {day: None}, 4), ("bbb", "Z", {day: 4.0}, 5)]
    statements = spark.createDataFrame(rows, landing.schemas.CASH_FLOW_STATEMENTS)
    root = new_run_dir(spark, "w")
    L.load_cash_flows(spark, statements.filter("_seq < 3"), dim, root, NOW)
    parts = L.load_cash_flows(spark, statements.filter("_seq >= 3"), dim, root, NOW)
    whole = L.load_cash_flows(spark, statements, dim, new_run_dir(spark, "w"), NOW)
    assert parts.columns == whole.columns and _as_set(parts, parts.columns) == _as_set(whole, whole.columns)


def test_cash_flows_only_fail_on_ambiguous_symbols_in_use(spark):
    dim = spark.createDataFrame(
        [_company(1, "aaa"), _company(2, "bbb"), _company(3, "bbb")], landing.schemas.DIM_COMPANY
    )
    statements = spark.createDataFrame(
        [("AAA", "X", {"2024-03-31": 1.0}, 1), ("BBB", "X", {"2024-03-31": 1.0}, 2)],
        landing.schemas.CASH_FLOW_STATEMENTS,
    )
    assert L.load_cash_flows(spark, statements.filter("_seq = 1"), dim, new_run_dir(spark, "w"), NOW).count() == 1
    with pytest.raises(ValueError, match="several companies"):
        L.load_cash_flows(spark, statements, dim, new_run_dir(spark, "w"), NOW)


def test_a_kept_batch_is_written_once(spark, monkeypatch):
    written = []
    new_dir = L.new_run_dir
    monkeypatch.setattr(L, "new_run_dir", lambda *a: written.append(a[1]) or new_dir(*a))
    root = new_dir(spark, "w")
    for seq in (1, 2):
        bars, dim = _small(spark, _bar(seq, "AAA", seq))
        L.upsert_prices(spark, root, L.kept_batch(price_fact(bars, dim, NOW)))
    assert written == ["price-batch"] * 2
