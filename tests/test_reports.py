"""Hourly statistics and the reports on them, against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from barlake.plans import duckdb_sql as SQL
from barlake.plans import reports
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark

CASES = [
    # (job, sql, key columns, tolerance)
    (reports.hourly_stats_report, SQL.HOURLY_STATS_SQL, 3, 1e-9),
    (reports.moving_average_report, SQL.MOVING_AVERAGE_SQL, 3, 1e-9),
    (reports.hourly_return_report, SQL.HOURLY_RETURN_SQL, 3, 1e-4),
    (reports.top_performers_report, SQL.TOP_PERFORMERS_SQL, 3, 1e-9),
    (reports.latest_hour_report, SQL.LATEST_HOUR_SQL, 1, 0),
    (reports.trailing_hours_report, SQL.TRAILING_HOURS_SQL, 3, 1e-9),
    (reports.top_performers_per_hour_report, SQL.TOP_PERFORMERS_PER_HOUR_SQL, 3, 1e-9),
    (reports.stale_symbols_report, SQL.STALE_SYMBOLS_SQL, 1, 0),
    (reports.hour_over_hour_return_report, SQL.HOUR_OVER_HOUR_RETURN_SQL, 3, 1e-4),
    (reports.hourly_ohlcv_report, SQL.HOURLY_OHLCV_SQL, 2, 1e-9),
    (reports.daily_ohlcv_report, SQL.DAILY_OHLCV_SQL, 2, 1e-9),
    (reports.hourly_vwap_report, SQL.HOURLY_VWAP_SQL, 2, 1e-9),
    (reports.daily_return_report, SQL.DAILY_RETURN_SQL, 2, 1e-9),
    (reports.intraday_volatility_report, SQL.INTRADAY_VOLATILITY_SQL, 2, 1e-7),
    (reports.moving_average_60min_report, SQL.MOVING_AVERAGE_60MIN_SQL, 2, 1e-9),
    (reports.sector_hourly_stats_report, SQL.SECTOR_HOURLY_STATS_SQL, 2, 1e-9),
    (reports.sector_leaders_report, SQL.SECTOR_LEADERS_SQL, 2, 1e-9),
    (reports.volume_leaders_daily_report, SQL.VOLUME_LEADERS_DAILY_SQL, 2, 0),
    (reports.dividend_events_report, SQL.DIVIDEND_EVENTS_SQL, 3, 0),
    (reports.split_events_report, SQL.SPLIT_EVENTS_SQL, 3, 0),
    (reports.split_adjusted_prices_report, SQL.SPLIT_ADJUSTED_PRICES_SQL, 2, 1e-9),
    (reports.moving_average_backtest_report, SQL.MOVING_AVERAGE_BACKTEST_SQL, 1, 1e-9),
    (reports.bar_gaps_report, SQL.BAR_GAPS_SQL, 2, 0),
    (reports.gap_filled_bars_report, SQL.GAP_FILLED_BARS_SQL, 2, 0),
    (reports.bar_anomaly_detection_report, SQL.BAR_ANOMALY_DETECTION_SQL, 2, 1e-6),
]


@pytest.mark.parametrize("job,sql,keys,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql, keys, tol):
    df = job(spark, sf_dir)
    expected = duck(sf_dir, sql)
    cols = df.columns
    assert list(expected.columns) == cols
    assert_same_rows(rows_of_spark(df, cols), rows_of_pandas(expected, cols), keys, tol)
