"""Landing-side and cash-flow reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from barlake.plans import duckdb_sql as SQL
from barlake.plans import loads, reports
from tests.conftest import assert_same_rows, duck, rows_of_pandas, rows_of_spark

CASES = [
    (reports.round_bar_times_report, SQL.ROUND_BAR_TIMES_SQL, 2, 0),
    (reports.latest_bar_per_key_report, SQL.LATEST_BAR_PER_KEY_SQL, 2, 0),
    (reports.sanitize_profiles_report, SQL.SANITIZE_PROFILES_SQL, 12, 0),
    (reports.bar_sanity_violations_report, SQL.BAR_SANITY_VIOLATIONS_SQL, 4, 0),
    (reports.late_bar_arrivals_report, SQL.LATE_BAR_ARRIVALS_SQL, 1, 1e-12),
    (reports.bar_revisions_report, SQL.BAR_REVISIONS_SQL, 2, 1e-12),
    (reports.duplicate_landings_report, SQL.DUPLICATE_LANDINGS_SQL, 1, 0),
    (reports.symbol_coverage_daily_report, SQL.SYMBOL_COVERAGE_DAILY_SQL, 1, 0),
    (reports.profile_completeness_report, SQL.PROFILE_COMPLETENESS_SQL, 1, 1e-12),
    (loads.rejected_bars_job, SQL.REJECTED_BARS_SQL, 4, 0),
    (reports.rejected_statements_report, SQL.REJECTED_STATEMENTS_SQL, 1, 0),
    (reports.resolve_bar_tickers_report, SQL.RESOLVE_BAR_TICKERS_SQL, 2, 0),
    (reports.resolve_statement_symbols_report, SQL.RESOLVE_STATEMENT_SYMBOLS_SQL, 1, 0),
    (reports.merge_actions_report, SQL.MERGE_ACTIONS_SQL, 1, 0),
    (reports.cash_flow_by_company_report, SQL.CASH_FLOW_BY_COMPANY_SQL, 6, 0),
    (reports.free_cash_flow_report, SQL.FREE_CASH_FLOW_SQL, 2, 0),
    (reports.trailing_twelve_month_cash_flow_report, SQL.TRAILING_TWELVE_MONTH_CASH_FLOW_SQL, 2, 0),
    (reports.cash_flow_qoq_change_report, SQL.CASH_FLOW_QOQ_CHANGE_SQL, 3, 1e-12),
    (reports.sector_cash_flow_totals_report, SQL.SECTOR_CASH_FLOW_TOTALS_SQL, 2, 0),
    (reports.latest_cash_flow_asof_report, SQL.LATEST_CASH_FLOW_ASOF_SQL, 2, 0),
]


@pytest.mark.parametrize("job,sql,keys,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql, keys, tol):
    df = job(spark, sf_dir)
    expected = duck(sf_dir, sql)
    cols = df.columns
    assert list(expected.columns) == cols
    assert_same_rows(rows_of_spark(df, cols), rows_of_pandas(expected, cols), keys, tol)
