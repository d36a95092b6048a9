"""barlake: an intraday stock-market warehouse built on Spark DataFrames.

The package lands vendor price bars, company profiles and cash-flow statements,
cleans and upserts them into a Parquet star schema (``dim_company``,
``fact_price_intraday``, ``fact_cashflow_quarterly``), and computes hourly
statistics, moving averages, returns, rankings and data-quality reports on it.

Layout:

* ``functions`` -- column expressions (cleaning, time rounding, formatting).
* ``sources`` -- declared-schema readers for landed files and warehouse tables.
* ``operators`` -- DataFrame -> DataFrame building blocks (reshape, resolve,
  upsert, statistics, bar analytics, quality checks, cash flow, correlation).
* ``plans`` -- whole jobs: loads, snapshot builds, reports and models.
* ``streaming`` -- Structured Streaming versions of the loads and statistics.
"""

__version__ = "0.1.0"
