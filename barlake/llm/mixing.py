"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but never more than a
number of passes over its own words. The rate target / size says how often each
document is taken: its whole part for certain, the fraction by a draw that
depends on the document and a seed alone, so a rerun takes the same copies. Of
several seeds each source uses the one that brings its words nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import adding, read_table, stored
from barlake.llm.words import WORD


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, source: str, size: str, weights: tuple[float, ...], share: float, max_passes: float
) -> DataFrame:
    """One row per source: its name, ``source_size`` and ``target``.

    Weights repeat over the sources by code point, NULL last. The targets share
    ``share`` times all words; one that passes ``max_passes`` times its source's
    size stops there and the rest is shared again by weight. That is the level
    L with sum(min(cap, weight * L)) = total, found from running sums over the
    sources ordered by cap / weight. The table has one row per source, not per
    document, so its windows are small."""
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (position % len(weights) + 1).cast("int"))
    rows = totals.select("source", "source_size", weight.alias("weight")).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_passes))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rows = rows.select(
        "*",
        (F.sum("source_size").over(everyone) * F.lit(float(share))).alias("total"),
        F.coalesce(F.sum("cap").over(before), F.lit(0.0)).alias("cap_before"),
        (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("weight_left"),
    )
    # While the sources before this one stand at their caps, this is the level of the others.
    level = (F.col("total") - F.col("cap_before")) / F.col("weight_left")
    rows = rows.withColumn("level", F.when(F.col("weight") * level < F.col("cap"), level))
    final = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("weight") * final, F.col("cap"))).alias("target"),
    )


#: Seeds tried for each source. One draw misses the target of a source with few
#: documents by a tenth or more, the best of these by well under a hundredth.
SEEDS = 32


def with_copies(
    docs: DataFrame,
    source: str = "source",
    size: str = "size",
    key: tuple[str, ...] = ("doc_id",),
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_passes: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` (both of the row's source) and ``copies``,
    how often the mix takes the row.

    ``size`` holds each row's words. Rows without words or an empty table give
    no copies of anything: rate 0. Rows that agree in ``key`` are drawn alike. A
    NULL source is a source of its own. Columns of the same names are replaced."""
    docs = adding(docs, "source_size", "target", "copies")
    targets = source_targets(docs, source, size, weights, share, max_passes)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(targets.select(F.col("source").alias("__source"), "source_size", "target", rate.alias("__rate")), "mix-rates")

    def copies(seed: Column) -> Column:
        # The top 53 bits of the hash as a number from 0 up to 1.
        draw = F.shiftrightunsigned(F.xxhash64(seed, *key), 11) / F.lit(float(1 << 53))
        return (F.floor("__rate") + (draw < F.col("__rate") - F.floor("__rate")).cast("int")).cast("int")

    rated = docs.join(rates, docs[source].eqNullSafe(rates["__source"]), "left")
    seeds = [seed + k for k in range(SEEDS)]
    of_source = ["__source", "source_size", "target", "__rate"]
    taken = rated.groupBy(*of_source).agg(*(F.sum(F.col(size) * copies(F.lit(s))).alias(f"__{s}") for s in seeds))
    missed = F.array(*(F.struct(F.abs(F.col(f"__{s}") - F.col("target")), F.lit(s).alias("seed")) for s in seeds))
    best = stored(taken.select(*of_source, F.array_min(missed)["seed"].alias("__seed")), "mix-seeds")
    drawn = docs.join(best, docs[source].eqNullSafe(best["__source"]), "left")
    return drawn.withColumn("copies", copies(F.col("__seed"))).drop("__source", "__rate", "__seed")


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", key: tuple[str, ...] = ("doc_id",), **options
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``,
    whatever their names."""
    keys = {f"key_{i}": docs[k] for i, k in enumerate(key)}
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
        *(column.alias(name) for name, column in keys.items()),
    )
    mixed = with_copies(rows, key=tuple(keys), **options).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, root, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "mix-sizes")
    return with_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
