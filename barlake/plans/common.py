"""Shared pieces of the jobs: the landing-to-fact plan and job settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.prices import price_fact
from barlake.session import configure, shared_dir
from barlake.sources import landing

# Load time stamped by jobs run without an explicit ``now``; a fixed value
# keeps reruns over the same input identical.
DEFAULT_NOW = dt.datetime(2026, 3, 2, 0, 0, 0)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply job settings and make sure the shared checkpoint folder is set."""
    configure(spark)
    shared_dir(spark)
    return spark


def landed_fact(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The price fact a load of the landed bars at ``root`` produces."""
    bars = landing.read_intraday_bars(spark, root)
    dim = landing.read_dim_company(spark, root)
    return price_fact(bars, dim, now)
