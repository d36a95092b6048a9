"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only after counting that it holds at most ``max_rows``
rows (the count stops early thanks to ``limit``). Larger sides fall back to a
shuffle join, where adaptive execution re-plans at run time and splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a narrow dimension projection may hold and still be broadcast. The
# projections broadcast here are a key plus a few short strings, well under
# 200 bytes a row, so the bound keeps a broadcast below about 200 MB.
BROADCAST_MAX_ROWS = 1_000_000


# Outcomes of size checks, keyed by the plan and the exact files it reads, so
# a table rewritten since (new file names) is counted again.
_checked: dict[tuple, bool] = {}


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows."""
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if its size is proven small, else leave it."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
