"""Report jobs over the landed tables: each reads the landing root, builds
the price fact and the hourly snapshot the way the loads would, and returns
the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import bars as B
from barlake.operators import cashflow as CF
from barlake.operators import companies as C
from barlake.operators import prices as P
from barlake.operators import correlation as R
from barlake.operators import quality as Q
from barlake.operators import stats as S
from barlake.operators.reshape import melt_prices, metric_panel, normalize_columns, panel_columns
from barlake.plans import models as M
from barlake.plans.common import landed_fact, prepare
from barlake.sources import landing


def _fact_and_dim(spark: SparkSession, root: str):
    prepare(spark)
    return landed_fact(spark, root), landing.read_dim_company(spark, root)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The hourly statistics snapshot, computed once and checkpointed to the
    shared folder so the reports that read it several times do not recompute
    the fact."""
    fact, dim = _fact_and_dim(spark, root)
    return S.hourly_stats(fact, dim).checkpoint()


def hourly_stats_report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_and_dim(spark, root)
    return S.hourly_stats(fact, dim)


def hourly_stats_approx_report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_and_dim(spark, root)
    return S.hourly_stats_approx(fact, dim)


def moving_average_report(spark: SparkSession, root: str) -> DataFrame:
    """The moving average reads its input twice (rows and per-day counts).
    Built from landed bars, the fact is a de-duplicating shuffle, so the four
    columns it needs are written once to the shared folder instead of being
    recomputed by both branches."""
    fact, dim = _fact_and_dim(spark, root)
    rows = fact.select("stock_sk", "price_time", "trade_date", "open_price").checkpoint()
    return S.moving_average(rows, dim)


def hourly_return_report(spark: SparkSession, root: str) -> DataFrame:
    return S.hourly_return(snapshot(spark, root))


def top_performers_report(spark: SparkSession, root: str) -> DataFrame:
    return S.top_performers(snapshot(spark, root))


def latest_hour_report(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_hour(snapshot(spark, root))


def trailing_hours_report(spark: SparkSession, root: str) -> DataFrame:
    return S.trailing_hours(snapshot(spark, root))


def top_performers_per_hour_report(spark: SparkSession, root: str) -> DataFrame:
    return S.top_performers_per_hour(snapshot(spark, root))


def stale_symbols_report(spark: SparkSession, root: str) -> DataFrame:
    return S.stale_symbols(snapshot(spark, root))


def hour_over_hour_return_report(spark: SparkSession, root: str) -> DataFrame:
    return S.hour_over_hour_return(snapshot(spark, root))


# Bar analytics over the price fact.

def hourly_ohlcv_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.hourly_ohlcv(fact)


def daily_ohlcv_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.daily_ohlcv(fact)


def hourly_vwap_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.hourly_vwap(fact)


def daily_return_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.daily_return(fact)


def intraday_volatility_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.intraday_volatility(fact)


def moving_average_60min_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.moving_average_60min(fact)


def ewma_open_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.ewma_open(fact)


def sector_hourly_stats_report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_and_dim(spark, root)
    return B.sector_hourly_stats(fact, dim)


def sector_leaders_report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_and_dim(spark, root)
    return B.sector_leaders(fact, dim)


def volume_leaders_daily_report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_and_dim(spark, root)
    return B.volume_leaders_daily(fact, dim)


def dividend_events_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.dividend_events(fact)


def split_events_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.split_events(fact)


def split_adjusted_prices_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads the fact twice (bars and splits per day), so it is computed once and stored."""
    fact, _ = _fact_and_dim(spark, root)
    return B.split_adjusted_prices(fact.drop("dividends", "inserted_at").checkpoint())


def moving_average_backtest_report(spark: SparkSession, root: str) -> DataFrame:
    """What holding each stock only above its moving average would have returned."""
    fact, _ = _fact_and_dim(spark, root)
    return B.moving_average_backtest(
        fact.select("stock_sk", "trade_date", "price_time", "open_price", "stock_splits").checkpoint()
    )


def bar_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.bar_gaps(fact)


def gap_filled_bars_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads the fact several times (dates, spans, closes, bars), so it is computed once and stored."""
    fact, _ = _fact_and_dim(spark, root)
    return B.gap_filled_bars(fact.drop("dividends", "stock_splits", "inserted_at").checkpoint())


def volume_quantiles_approx_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return B.volume_quantiles_approx(fact)


def bar_anomaly_detection_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads the fact twice (opens and rows per day), so it is computed once and stored."""
    fact, _ = _fact_and_dim(spark, root)
    return B.bar_anomaly_detection(fact.select("stock_sk", "trade_date", "price_time", "open_price").checkpoint())


# Landing-side reports: cleaning, reshaping and quality of the feeds.

def watchlist_symbols(spark: SparkSession, root: str) -> list[str]:
    """The watchlist tickers, read from the wide panels' column names."""
    panels = landing.read_watchlist_panels(spark, root)
    return sorted(t.upper() for t in panel_columns(panels.columns))


def round_bar_times_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.round_bar_times(landing.read_intraday_bars(spark, root))


def latest_bar_per_key_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return P.latest_bar_per_key(landing.read_intraday_bars(spark, root))


def normalize_columns_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return normalize_columns(landing.read_intraday_bars(spark, root), upper_case=False)


def sanitize_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.sanitize_profiles(landing.read_company_profiles(spark, root))


def melt_prices_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return melt_prices(landing.read_watchlist_panels(spark, root), drop_empty=True)


def melt_prices_keep_empty_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return melt_prices(landing.read_watchlist_panels(spark, root), drop_empty=False)


def scan_company_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the watchlist tickers."""
    prepare(spark)
    profiles = landing.read_company_profiles(spark, root)
    return landing.scan_company_profiles(profiles, watchlist_symbols(spark, root))


def scan_price_bars_report(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist tickers' landed bars on their latest trade date."""
    prepare(spark)
    return landing.scan_price_bars(landing.read_intraday_bars(spark, root), watchlist_symbols(spark, root))


def metric_panel_report(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist panels' open prices as a time x ticker table."""
    prepare(spark)
    return metric_panel(landing.read_watchlist_panels(spark, root), "open_price")


def transpose_cash_flow_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landed statement as rows of fiscal dates and columns of line items."""
    prepare(spark)
    return CF.transpose_statements(landing.read_cash_flow_statements(spark, root))


def scan_cash_flows_report(spark: SparkSession, root: str) -> DataFrame:
    """Statements of the watchlist tickers."""
    prepare(spark)
    statements = landing.read_cash_flow_statements(spark, root)
    return landing.scan_cash_flows(statements, watchlist_symbols(spark, root))


def bar_sanity_violations_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.bar_sanity_violations(landing.read_intraday_bars(spark, root))


def late_bar_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.late_bar_arrivals(landing.read_intraday_bars(spark, root))


def bar_revisions_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.bar_revisions(landing.read_intraday_bars(spark, root))


def duplicate_landings_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.duplicate_landings(
        {
            "intraday_bars": landing.read_intraday_bars(spark, root),
            "watchlist_panels": landing.read_watchlist_panels(spark, root),
            "company_profiles": landing.read_company_profiles(spark, root),
            "cash_flow_statements": landing.read_cash_flow_statements(spark, root),
        }
    )


def symbol_coverage_daily_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.symbol_coverage_daily(landing.read_intraday_bars(spark, root), landing.read_dim_company(spark, root))


def distinct_tickers_daily_approx_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.distinct_tickers_daily_approx(landing.read_intraday_bars(spark, root))


def profile_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.profile_completeness(landing.read_company_profiles(spark, root))


def rejected_statements_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return CF.rejected_statements(
        landing.read_cash_flow_statements(spark, root), landing.read_dim_company(spark, root)
    )


def panel_long_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.panel_long_reconciliation(
        landing.read_watchlist_panels(spark, root), landing.read_intraday_bars(spark, root)
    )


def resolve_bar_tickers_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.resolve_bar_tickers(landing.read_intraday_bars(spark, root), landing.read_dim_company(spark, root))


def resolve_statement_symbols_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.resolve_statement_symbols(
        landing.read_cash_flow_statements(spark, root), landing.read_dim_company(spark, root)
    )


def merge_actions_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.merge_actions(landing.read_dim_company(spark, root), landing.read_company_profiles(spark, root))


def assign_surrogate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return C.assign_surrogate_keys(landing.read_dim_company(spark, root), landing.read_company_profiles(spark, root))


# Cash-flow reports over the fact a load of the landed statements produces.

def _cells(spark: SparkSession, root: str):
    prepare(spark)
    dim = landing.read_dim_company(spark, root)
    return CF.cash_flow_cells(landing.read_cash_flow_statements(spark, root), dim), dim


def cash_flow_by_company_report(spark: SparkSession, root: str) -> DataFrame:
    cells, dim = _cells(spark, root)
    return CF.cash_flow_by_company(cells, dim)


def free_cash_flow_report(spark: SparkSession, root: str) -> DataFrame:
    cells, _ = _cells(spark, root)
    return CF.free_cash_flow(cells)


def trailing_twelve_month_cash_flow_report(spark: SparkSession, root: str) -> DataFrame:
    cells, _ = _cells(spark, root)
    return CF.trailing_twelve_month_cash_flow(cells)


def cash_flow_qoq_change_report(spark: SparkSession, root: str) -> DataFrame:
    cells, dim = _cells(spark, root)
    return CF.cash_flow_qoq_change(CF.cash_flow_by_company(cells, dim))


def sector_cash_flow_totals_report(spark: SparkSession, root: str) -> DataFrame:
    cells, dim = _cells(spark, root)
    return CF.sector_cash_flow_totals(CF.cash_flow_by_company(cells, dim))


def latest_cash_flow_asof_report(spark: SparkSession, root: str) -> DataFrame:
    cells, _ = _cells(spark, root)
    fact, _ = _fact_and_dim(spark, root)
    return CF.latest_cash_flow_asof(B.daily_ohlcv(fact), cells)


# Correlation of returns across stocks.

def return_correlation_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return R.return_correlation(fact)


def correlation_clusters_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return R.correlation_clusters(R.return_correlation(fact))


# Models over the price fact.

def open_price_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return M.open_price_forecast(fact.checkpoint())


def return_profile_clusters_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return M.return_profile_clusters(fact)


def split_detection_report(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = _fact_and_dim(spark, root)
    return M.split_detection(fact)


def cash_flow_restatements_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return CF.cash_flow_restatements(landing.read_cash_flow_statements(spark, root))
