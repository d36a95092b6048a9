"""Sequential per-stock computations against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from barlake.operators import bars as B
from barlake.operators import stats as S
from barlake.operators.sequences import blocked_rows_window
from barlake.plans import reports


def _fact_rows(spark, rows):
    """Build a small price fact from (stock_sk, price_time, open) triples."""
    data = [
        (sk, t, None if o is None else Decimal(str(o)), t.date())
        for sk, t, o in rows
    ]
    return spark.createDataFrame(
        data, "stock_sk long, price_time timestamp_ntz, open_price decimal(18,6), trade_date date"
    )


def test_blocked_window_matches_plain_window(spark):
    base = dt.datetime(2024, 1, 2, 9, 30)
    rows = []
    for sk, n in ((1, 230), (2, 7), (3, 1)):
        for i in range(n):
            t = base + dt.timedelta(days=i // 9, minutes=5 * (i % 9))
            rows.append((sk, t, None if i % 17 == 3 else 100 + (i * 7) % 13))
    fact = _fact_rows(spark, rows)
    blocked = blocked_rows_window(
        fact, "stock_sk", "trade_date", "price_time", 12,
        lambda w: {"m": F.avg("open_price").over(w)}, block_rows=16,
    )
    got = {(r.stock_sk, r.price_time): r.m for r in blocked.collect()}
    assert len(got) == len(rows)
    by_stock = {}
    for sk, t, o in sorted(rows):
        by_stock.setdefault(sk, []).append((t, o))
    for sk, seq in by_stock.items():
        for i, (t, _) in enumerate(seq):
            frame = [o for _, o in seq[max(0, i - 12): i + 1] if o is not None]
            want = None if not frame else sum(frame) / len(frame)
            have = got[(sk, t)]
            assert (want is None and have is None) or abs(float(have) - want) < 1e-9


def test_moving_average_example(spark):
    # Opens 1 to 15 with a night after the tenth give 7, 8, 9 on rows 13-15.
    base = dt.datetime(2024, 1, 2, 9, 30)
    rows = [(1, base + dt.timedelta(minutes=5 * i), i + 1) for i in range(10)]
    rows += [(1, base + dt.timedelta(days=1, minutes=5 * i), 11 + i) for i in range(5)]
    fact = _fact_rows(spark, rows)
    dim = spark.createDataFrame([(1, "aaa", "a co")], "stock_sk long, stock_symbol string, company_name string")
    out = [r.mvg_avg_1hr for r in S.moving_average(fact, dim).collect()]
    assert [float(x) for x in out[12:]] == [7.0, 8.0, 9.0]


def _ewma_brute(opens, alpha):
    e, out = None, []
    for x in opens:
        if x is not None:
            e = float(x) if e is None else alpha * float(x) + (1 - alpha) * e
        out.append(e)
    return out


def test_ewma_matches_recurrence(spark):
    base = dt.datetime(2024, 1, 2, 9, 30)
    rows = []
    for sk, n in ((1, 40), (2, 5)):
        for i in range(n):
            t = base + dt.timedelta(days=i // 6, minutes=5 * (i % 6))
            # Stock 1 starts with two days of NULL opens; some NULLs later.
            o = None if (sk == 1 and i < 13) or i % 7 == 5 else 50 + i % 5
            rows.append((sk, t, o))
    fact = _fact_rows(spark, rows)
    got = {(r.stock_sk, r.price_time): r.ewma for r in B.ewma_open(fact, span=13).collect()}
    for sk in (1, 2):
        seq = sorted((t, o) for s, t, o in rows if s == sk)
        want = _ewma_brute([o for _, o in seq], 2 / 14)
        for (t, _), w in zip(seq, want):
            h = got[(sk, t)]
            assert (w is None and h is None) or math.isclose(h, w, rel_tol=1e-12)


def test_ewma_on_landed_data(spark, sf_dir):
    out = reports.ewma_open_report(spark, sf_dir)
    rows = out.collect()
    by_stock = {}
    for r in rows:
        by_stock.setdefault(r.stock_sk, []).append((r.price_time, r.open_price, r.ewma))
    for seq in by_stock.values():
        seq.sort()
        want = _ewma_brute([o for _, o, _ in seq], 2 / 14)
        for (_, _, h), w in zip(seq, want):
            assert (w is None and h is None) or math.isclose(h, w, rel_tol=1e-9)


def test_backtest_over_block_borders(spark):
    base = dt.datetime(2024, 1, 2, 9, 30)
    rows = []
    for sk, n in ((1, 150), (2, 2), (3, 1)):
        for i in range(n):
            # A 2:1 split on the sixth day; missing, zero and negative opens in between.
            price = None if i % 19 == 4 else 0 if i % 23 == 7 else -1 if i % 29 == 9 else (100 + i * 7 % 13) / (2 if i >= 50 else 1)
            split = Decimal(2) if sk == 1 and i == 50 else Decimal(0)
            t = base + dt.timedelta(days=i // 10, minutes=5 * (i % 10))
            rows.append((sk, t, None if price is None else Decimal(str(price)), split, t.date()))
    rows.append((4, base, None, Decimal(0), base.date()))
    schema = "stock_sk long, price_time timestamp_ntz, open_price decimal(18,6), stock_splits decimal(18,6), trade_date date"
    got = {r.stock_sk: r for r in B.moving_average_backtest(spark.createDataFrame(rows, schema), block_rows=16).collect()}
    assert set(got) == {1, 2}
    for sk, row in got.items():
        x = [float(o) / (2 if sk == 1 and t < base + dt.timedelta(days=5) else 1) for s, t, o, _, _ in rows if s == sk and o and o > 0]
        held = [i for i in range(len(x) - 1) if x[i] > sum(x[max(0, i - 12) : i + 1]) / min(i + 1, 13) * (1 + 1e-9)]
        assert (row.bars, row.held_bars) == (len(x) - 1, len(held))
        assert math.isclose(row.rule_growth, math.prod(x[i + 1] / x[i] for i in held), rel_tol=1e-9)
        assert math.isclose(row.hold_growth, x[-1] / x[0], rel_tol=1e-12)


def test_backtest_of_nothing(spark):
    schema = "stock_sk long, price_time timestamp_ntz, open_price decimal(18,6), stock_splits decimal(18,6), trade_date date"
    assert B.moving_average_backtest(spark.createDataFrame([], schema)).collect() == []


def test_bars_are_computed_once_for_averages_and_gaps(spark, sf_dir):
    """The landed bars are read by an earlier step only, not again by each part of the plan."""
    for report in (reports.ewma_open_report, reports.gap_filled_bars_report):
        plan = report(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "intraday_bars" not in plan and "FlatMapGroupsInPandas" not in plan
