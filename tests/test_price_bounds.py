"""Which landed values the price fact can hold. All values are made up."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from barlake.functions.columns import clean_double
from barlake.operators.prices import PRICE_COLUMNS, fits_fact
from barlake.schemas import PRICE_DECIMAL

EDGES = [10.0**12, 2.0**63]
VALUES = [None, math.nan, math.inf, 0.0, 12.5, 1e300] + [math.nextafter(e, to) for e in EDGES for to in (0, e, math.inf)]


def test_values_fit_where_their_conversion_works_and_none_is_converted(spark):
    values = spark.createDataFrame([(v,) for v in VALUES] + [(-v,) for v in VALUES if v], "v double")
    for name, kind in (("open_price", PRICE_DECIMAL), ("stock_splits", PRICE_DECIMAL), ("volume", "long")):
        bars = values.select(*(F.col("v").alias(c) if c == name else F.lit(1.0).alias(c) for c in (*PRICE_COLUMNS, "volume")))
        clean = clean_double(name)
        converts = clean.isNull() | clean.try_cast(kind).isNotNull()
        assert bars.filter(fits_fact() != converts).isEmpty()
        assert bars.filter(~fits_fact()).count() > 0
    # Trial conversions made loads several times slower.
    assert "cast(" not in str(fits_fact()).lower()
