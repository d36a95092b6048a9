"""Exact search for the vectors with the largest inner products.

Each component of the candidates is a list sorted by value; the score of a
candidate adds one weighted entry of every list. The lists are read from their
best ends only, in order, never looked up by candidate: what has been read of a
candidate gives a lower and an upper bound of its score, reading stops being
useful once no other candidate can reach the best ones found, and only those
that still can are scored in full.

Candidates and queries are dealt into blocks of bounded size and every pair of
blocks is one task's work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import read_table, stored

#: Vectors in a block of candidates and of queries, on average.
CANDIDATES = 8192
QUERIES = 2048
#: Candidates whose lists are read together, and the parts of each list that
#: have been read at each stop.
GROUP = 2048
DEPTHS = (0.35, 0.6, 0.8)


def top_of_group(queries: np.ndarray, rows: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that can be among the ``k`` best of their query, given
    that it already has ``k`` candidates scoring ``floor`` or more.

    A query reads the lists of its positive components from the top and those of
    its negative ones from the bottom."""
    n = len(rows)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    ordered = np.sort(rows, axis=0)
    low, high = ordered[0], ordered[-1]
    alive = np.ones((len(queries), n), dtype=bool)
    for depth in DEPTHS:
        read = int(depth * n)
        top, bottom = ordered[n - 1 - read], ordered[read]
        # Entries beyond the place read so far are at most ``top`` (at least ``bottom``).
        most = up @ np.maximum(rows, top).T + down @ np.minimum(rows, bottom).T
        if n > k:
            least = up @ np.where(rows >= top, rows, low).T + down @ np.where(rows <= bottom, rows, high).T
            floor = np.maximum(floor, np.partition(least, n - k, axis=1)[:, n - k])
        alive &= most >= floor[:, None]
        if alive.mean() < 0.02:
            break
    return np.nonzero(alive)


def search_block(query_ids, queries, row_ids, rows, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query, ties to the smaller id."""
    floor = np.full(len(queries), -np.inf)
    best = pd.DataFrame({"q": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
    for at in range(0, len(rows), GROUP):
        part, ids = rows[at : at + GROUP], row_ids[at : at + GROUP]
        # One more than k, as a query may meet itself among the rows.
        q, r = top_of_group(queries, part, floor, k + 1)
        score = np.concatenate(
            [np.einsum("ij,ij->i", queries[q[i : i + 65536]], part[r[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.empty(0)]
        )
        best = pd.concat([best, pd.DataFrame({"q": q, "vec_id": ids[r], "score": score})[query_ids[q] != ids[r]]])
        best = best.sort_values(["q", "score", "vec_id"], ascending=[True, False, True])
        best = best[best.groupby("q").cumcount() < k]
        full = best.groupby("q")["score"].agg(["min", "size"]).query("size == @k")
        floor[full.index] = full["min"]
    return pd.DataFrame({"query_id": query_ids[best["q"]], "vec_id": best["vec_id"], "score": best["score"].astype("int64")})


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _search_tile(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(candidates) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    width = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
    parts = [
        search_block(
            part["vec_id"].to_numpy(), _matrix(part["vector"], width),
            candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width), k,
        )
        for _, part in queries.groupby(np.arange(len(queries)) // 512)
    ]
    return pd.concat(parts)


def nearest_by_product(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of every query with the other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` is a condition on its columns. Scores are exact while they stay
    below 2^53. Vectors that are NULL or hold a NULL take no part, nor do rows
    without an id; where an id repeats, the smallest of its vectors counts. The
    shorter of two vectors is filled up with zeros. Ties go to the smaller id.
    Returns query_id, rank (from 1), vec_id and score; an empty table gives none."""
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & F.col("vec_id").isNotNull()
    rows = stored(vectors.filter(whole).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    asked = rows.filter(is_query)
    n_blocks = -(-rows.count() // CANDIDATES) or 1
    n_query_blocks = -(-asked.count() // QUERIES) or 1
    block = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select(block(1, n_blocks).alias("block"), every(n_query_blocks).alias("query_block"), "vec_id", "vector")
    queries = asked.select(every(n_blocks).alias("block"), block(2, n_query_blocks).alias("query_block"), "vec_id", "vector")
    found = (
        candidates.groupBy("block", "query_block")
        .cogroup(queries.groupBy("block", "query_block"))
        .applyInPandas(lambda c, q: _search_tile(c, q, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on
    components in steps of 1/64."""
    rows = read_table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = rows.filter(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest_by_product(steps, F.col("vec_id") % 20 == 0)
