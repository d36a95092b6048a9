"""Per-stock sequential computations that stay balanced under skew.

A window partitioned by stock alone sends a stock's whole history to one task,
and a hot ticker can hold a third of all rows. Everything here partitions by
(stock, trade date) -- at most 86,400 fact rows, because the fact keeps one
row per stock and whole second -- or by (stock, fixed-size block of row
positions), and stitches days together through small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.joins import small_side

# Rows per block of a blocked window; a block plus its halo is one task's sort.
BLOCK_ROWS = 65_536


def row_positions(df: DataFrame, key: str, day: str, order: str, out: str = "rn") -> DataFrame:
    """Add ``out``: the row's 1-based position in its key's ``order`` sequence.

    Rows before each day come from a per-(key, day) count table, prefix-summed
    per key (one row per day, so no skew), and are added to the position
    within the day.
    """
    per_day = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("__day_rows"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        key, day, F.coalesce(F.sum("__day_rows").over(before), F.lit(0)).alias("__offset")
    )
    in_day = Window.partitionBy(key, day).orderBy(order)
    return (
        df.join(small_side(offsets), [key, day], "inner")
        .withColumn(out, F.col("__offset") + F.row_number().over(in_day))
        .drop("__offset")
    )


def with_halo(df: DataFrame, key: str, rn: str, preceding: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each row to a block of ``block_rows`` positions and copy the last
    ``preceding`` rows of every block into the next one as halo rows.

    A rows frame of up to ``preceding`` rows back, evaluated per (key, block),
    then sees exactly the rows it would see over the whole sequence.
    """
    if block_rows < preceding:
        raise ValueError("block_rows must be at least the frame length")
    pos = F.col(rn) - 1
    block = F.floor(pos / block_rows).cast("long")
    in_halo = (pos % block_rows) >= (block_rows - preceding)
    targets = F.when(
        in_halo,
        F.array(
            F.struct(block.alias("__block"), F.lit(False).alias("__halo")),
            F.struct((block + 1).alias("__block"), F.lit(True).alias("__halo")),
        ),
    ).otherwise(F.array(F.struct(block.alias("__block"), F.lit(False).alias("__halo"))))
    return df.withColumn("__t", F.explode(targets)).select("*", "__t.__block", "__t.__halo").drop("__t")


def blocked_rows_window(
    df: DataFrame,
    key: str,
    day: str,
    order: str,
    preceding: int,
    build,
    block_rows: int = BLOCK_ROWS,
    frame_end: int = 0,
) -> DataFrame:
    """Evaluate ``build(window)`` over ROWS BETWEEN ``preceding`` PRECEDING AND
    ``frame_end`` (0 = CURRENT ROW, -1 = 1 PRECEDING) per ``key`` in ``order``,
    skew-safely.

    ``build`` receives the window spec and returns a dict of output column
    name -> expression; the rows come back with those columns added.
    """
    positioned = row_positions(df, key, day, order, "__rn")
    haloed = with_halo(positioned, key, "__rn", preceding, block_rows)
    w = Window.partitionBy(key, "__block").orderBy("__rn").rowsBetween(-preceding, frame_end)
    cols = build(w)
    out = haloed
    for name, expr in cols.items():
        out = out.withColumn(name, expr)
    return out.filter(~F.col("__halo")).drop("__rn", "__block", "__halo")
