"""Closes carried over whole missing days, and percentages of exact halves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from barlake.functions.columns import percent_change
from barlake.operators.bars import gap_filled_bars


def test_a_day_without_bars_gets_the_close_before_it(spark):
    first, last = dt.datetime(2024, 1, 2, 15, 55), dt.datetime(2024, 1, 4, 9, 30)
    rows = [(1, first, 7), (1, last, 9), (2, dt.datetime(2024, 1, 3, 9, 30), 5)]
    fact = spark.createDataFrame(
        [(sk, t, *[Decimal(p)] * 4, 100, t.date()) for sk, t, p in rows],
        "stock_sk long, price_time timestamp_ntz, open_price decimal(18,6), high_price decimal(18,6), "
        "low_price decimal(18,6), close_price decimal(18,6), volume long, trade_date date",
    )
    filled = gap_filled_bars(fact).filter("stock_sk = 1 and filled").collect()
    assert len(filled) == 78
    assert {(r.price_time.day, r.open_price, r.close_price, r.volume) for r in filled} == {(3, Decimal(7), Decimal(7), 0)}


def test_percent_change_is_rounded_once(spark):
    cases = [
        ("100.0050000001", "100.0000000001", 0.0),  # just under half a step
        ("100.0050000000", "100.0000000000", 0.01),
        ("99.9950000000", "100.0000000000", -0.01),
        ("101", "112", -9.82),
        ("5", "5", 0.0),
        ("-3", "-2", 50.0),
        ("999999999999", "0.0000000001", 999999999999e12),
        ("1", "0", None),
        (None, "1", None),
    ]
    rows = [(i, v and Decimal(v), Decimal(b)) for i, (v, b, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "i int, v decimal(22,10), b decimal(22,10)")
    got = {r.i: r.p for r in frame.select("i", percent_change("v", "b").alias("p")).collect()}
    for i, (_, _, expected) in enumerate(cases):
        assert got[i] == expected or abs(got[i] / expected - 1) < 1e-12
