"""Merges companies that the dimension holds more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import ntz_literal, ticker_key
from barlake.operators.cashflow import cash_flow_key
from barlake.operators.joins import small_side
from barlake.plans import loads as L
from barlake.plans.common import DEFAULT_NOW, prepare
from barlake.schemas import COMPANY_ATTRIBUTES, DIM_COMPANY, field_names
from barlake.session import new_run_dir
from barlake.sources.warehouse import read_table, table_exists, write_table

#: Replaced keys with the key that stands for them now.
KEY_MAP = "replaced_company_keys"


def company_groups(dim: DataFrame) -> DataFrame:
    """One row per company: ``ticker`` (its symbol upper-cased without outer spaces), the
    dimension's columns as merged, and ``keys``, all keys it had.

    The smallest key stays, with the attributes of the row written last. Rows without a
    symbol are companies of their own."""
    written = F.struct("inserted_at", "stock_sk")
    alone = F.when(F.col("stock_symbol").isNull(), F.col("stock_sk"))
    merged = dim.groupBy(ticker_key("stock_symbol").alias("ticker"), alone.alias("alone")).agg(
        F.min("stock_sk").alias("stock_sk"),
        F.max_by(F.struct(F.lower(F.trim("stock_symbol")).alias("stock_symbol"), *COMPANY_ATTRIBUTES, "inserted_at"), written).alias("last"),
        F.collect_list("stock_sk").alias("keys"),
    )
    return merged.select("ticker", "stock_sk", "last.*", "keys")


def _merged_prices(fact: DataFrame, moved: DataFrame) -> DataFrame:
    """Rows of merged companies under one key; of several at a time the last written stays."""
    values = [c for c in fact.columns if c not in ("stock_sk", "price_time")]
    rows = fact.join(small_side(moved), fact["stock_sk"] == moved["old_sk"], "left")
    own = rows.filter("old_sk IS NULL").select(*[fact[c] for c in fact.columns])
    last = F.max_by(F.struct(*values), F.struct("inserted_at", -fact["stock_sk"]))
    joined = rows.filter("old_sk IS NOT NULL").groupBy("new_sk", "price_time").agg(last.alias("row"))
    return own.unionByName(joined.select(F.col("new_sk").alias("stock_sk"), "price_time", "row.*"))


def _merged_cash_flows(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company and fiscal date; each amount is the last written one there is."""
    fixed = ("cash_flow_sk", "stock_sk", "fiscal_date", "stock_symbol", "inserted_at")
    keys = companies.select(F.explode("keys").alias("old_sk"), F.col("stock_sk").alias("new_sk"), F.col("stock_symbol").alias("symbol"))
    rows = fact.join(small_side(keys), fact["stock_sk"] == keys["old_sk"])
    written = F.struct("inserted_at", -fact["stock_sk"])
    items = [F.max_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), written)).alias(c) for c in fact.columns if c not in fixed]
    merged = rows.groupBy(F.col("new_sk").alias("stock_sk"), "fiscal_date", F.col("symbol").alias("stock_symbol")).agg(
        F.min("inserted_at").alias("inserted_at"), *items
    )
    return merged.withColumn("cash_flow_sk", cash_flow_key()).select(*[f"`{c}`" for c in fact.columns])


def merge_duplicate_companies(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Merge companies whose symbols differ only in case or outer spaces, and move their
    facts to the key that stays.

    ``replaced_company_keys`` keeps every key ever replaced with the one that stands for
    it. The dimension is written last, so a run that dies before can be repeated; where
    nothing is left to merge, nothing is written. Returns one row per company: ticker,
    stock_sk, the dimension rows it had and its rows in each fact. The snapshot shows
    the merged companies from its next refresh on."""
    prepare(spark)
    dim = read_table(spark, root, L.DIM)
    companies = company_groups(dim).checkpoint()
    several = companies.filter(F.size("keys") > 1)
    moved = several.select(F.explode("keys").alias("old_sk"), F.col("stock_sk").alias("new_sk"))
    merging = not several.isEmpty()
    if merging:
        replaced = moved.filter("old_sk <> new_sk").withColumn("replaced_at", ntz_literal(now))
        if table_exists(spark, root, KEY_MAP):
            # Where an earlier survivor is replaced now, its keys follow.
            earlier = read_table(spark, root, KEY_MAP).join(replaced.select("old_sk"), "old_sk", "left_anti")
            later = replaced.select(F.col("old_sk").alias("new_sk"), F.col("new_sk").alias("newest_sk"))
            follows = earlier.join(later, "new_sk", "left").withColumn("new_sk", F.coalesce("newest_sk", "new_sk"))
            replaced = replaced.unionByName(follows.drop("newest_sk"))
        write_table(replaced, root, KEY_MAP)
        if table_exists(spark, root, L.PRICES):
            fact = read_table(spark, root, L.PRICES)
            dates = fact.join(small_side(moved), fact["stock_sk"] == moved["old_sk"], "left_semi").select("trade_date").distinct()
            touched = fact.join(F.broadcast(dates.checkpoint()), "trade_date", "left_semi").select(*fact.columns)
            L.write_price_rows(_merged_prices(touched, moved), root)
    renamed = dim.filter(~F.col("stock_symbol").eqNullSafe(F.lower(F.trim("stock_symbol"))))
    if merging or not renamed.isEmpty():
        if table_exists(spark, root, L.CASH):
            write_table(_merged_cash_flows(read_table(spark, root, L.CASH), companies), root, L.CASH)
        write_table(companies.select(*field_names(DIM_COMPANY)), root, L.DIM)

    def rows_in(name: str, count: str) -> DataFrame:
        if not table_exists(spark, root, name):
            return spark.createDataFrame([], f"stock_sk long, {count} long")
        return read_table(spark, root, name).groupBy("stock_sk").agg(F.count("*").alias(count))

    found = companies.join(rows_in(L.PRICES, "price_rows"), "stock_sk", "left").join(rows_in(L.CASH, "cash_flow_rows"), "stock_sk", "left")
    return found.select(
        "ticker", "stock_sk", F.size("keys").cast("long").alias("merged_rows"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("price_rows", "cash_flow_rows")],
    )


def merge_duplicate_companies_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the landed tables into a new warehouse and merge its duplicate companies."""
    prepare(spark)
    root = new_run_dir(spark, "warehouse")
    L.load_warehouse(spark, landing_root, root)
    return merge_duplicate_companies(spark, root)
