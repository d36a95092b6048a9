"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time helpers work on TIMESTAMP_NTZ values without any zone
conversion: the data's times are exchange wall-clock times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: ColumnOrName) -> Column:
    """NaN and +/-infinity become NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(c)


def missing(c: ColumnOrName) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def ticker_key(c: ColumnOrName) -> Column:
    """Symbol match key: outer spaces removed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def lower_or_null(c: ColumnOrName) -> Column:
    """Lower-case a string by Unicode rules, keeping spaces; '' becomes NULL."""
    return F.nullif(F.lower(_col(c)), F.lit(""))


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, zone-free."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))


def micros_of_second(c: ColumnOrName) -> Column:
    """Microseconds past the whole second of a timestamp (0 .. 999999)."""
    return F.pmod(epoch_micros(c), F.lit(1_000_000))


def round_to_second(c: ColumnOrName) -> Column:
    """Round a TIMESTAMP_NTZ to the nearest whole second, halves up.

    Plain integer arithmetic on the microsecond count, so no calendar or
    zone logic runs per row.
    """
    c = _col(c)
    us = micros_of_second(c)
    delta = F.when(us >= 500_000, F.lit(1_000_000) - us).otherwise(-us)
    return F.timestamp_add("MICROSECOND", delta, c)


def floor_hour(c: ColumnOrName) -> Column:
    """Floor a TIMESTAMP_NTZ to the start of its clock hour."""
    c = _col(c)
    into_hour = F.pmod(epoch_micros(c), F.lit(3_600_000_000))
    return F.timestamp_add("MICROSECOND", -into_hour, c)


def format_minute(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd HH:mm' label of a time."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm")


def format_second(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd HH:mm:ss' label of a time."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def parse_minute(c: ColumnOrName) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm' label back to a TIMESTAMP_NTZ, keeping the hour."""
    return F.to_timestamp_ntz(_col(c), F.lit("yyyy-MM-dd HH:mm"))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, with no zone conversion."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def percent_change(value: ColumnOrName, base: ColumnOrName, scale: int = 2) -> Column:
    """(value - base) / base * 100 in exact decimal arithmetic, rounded half away
    from zero to ``scale`` places and returned as DOUBLE; NULL for a zero base."""
    value, base = _col(value), _col(base)
    # Half steps of the last place, cut to whole steps: what is divided is a
    # multiple of the divisor, so no quotient is rounded on the way.
    halves = F.abs(value - base) * F.lit(2 * 100 * 10**scale) + F.abs(base)
    step = F.abs(F.when(base != 0, base)) * F.lit(2)
    steps = ((halves - halves % step) / step).cast("double")
    return F.when((value < base) == (base < 0), steps).otherwise(-steps) / F.lit(float(10**scale)) + F.lit(0.0)
