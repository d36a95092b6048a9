"""Vector codes against plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from barlake.llm import vector_codes as V

SCHEMA = "vec_id long, label string, embedding array<double>, code int, error string"


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors with Python integers, one vector at a time."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (away(part, book[e]), e))
    for _ in range(rounds):
        chosen = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, chosen) if c[p] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(away(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return books, codes, errors


def test_codes_equal_plain_integers(spark):
    rand = random.Random(3)
    rows = [(i, f"l{i % 3}", [rand.uniform(-3, 3) for _ in range(8)], 1, "x") for i in range(90)]
    rows += [(5, None, rows[5][2], 1, "x"), (90, None, [0.0] * 8, 1, "x"), (91, None, [0.0] * 8, 1, "x")]
    bad = [(92, "l1", None, 1, "x"), (93, "l1", [None] + [1.0] * 7, 1, "x"), (94, "l1", [math.nan] * 8, 1, "x"), (95, "l1", [math.inf] * 8, 1, "x")]
    vectors = V.whole_vectors(spark.createDataFrame(rows + bad, SCHEMA), F.col("embedding"), 16)
    books = V.learn_codebooks(vectors, parts=4, entries=10, rounds=3)
    whole = sorted((i, [math.floor(16 * x) for x in v], label) for i, label, v, *_ in [(r[0], r[1] or "", r[2]) for r in rows])
    plain, codes, errors = plain_codes([v for _, v, _ in whole], 4, 10, 3)
    assert books.tolist() == plain
    got = [(r["vec_id"], r["label"] or "", r["code"], r["error"]) for r in V.encode_vectors(vectors, books).collect()]
    assert sorted(got) == sorted((i, label, c, e) for (i, _, label), c, e in zip(whole, codes, errors))


def test_products_are_exact_for_large_numbers():
    rand = np.random.default_rng(1)
    a, b = (rand.integers(-V.LARGEST + 1, V.LARGEST, (50, 33)) for _ in range(2))
    exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert V.exact_products(a, b).tolist() == exact
    assert (a.astype(float) @ b.T.astype(float)).astype(np.int64).tolist() != exact
    index, distance = V.nearest_entries(a, np.concatenate([b, a, a]))
    assert index.tolist() == list(range(50, 100)) and not distance.any()


def test_no_vectors_and_uneven_lengths(spark):
    none = V.whole_vectors(spark.createDataFrame([(1, "a", None, 1, "x")], SCHEMA), F.col("embedding"), 16)
    books = V.learn_codebooks(none)
    assert books.size == 0 and V.encode_vectors(none, books).collect() == []
    rows = spark.createDataFrame([(1, "a", [1.0, 2.0, 3.0], 1, "x"), (2, "a", [1.0], 1, "x")], SCHEMA)
    whole = V.whole_vectors(rows, F.col("embedding"), 1)
    assert V.learn_codebooks(whole, parts=2, rounds=0).tolist() == [[[1, 2], [1, 0]], [[3, 0], [0, 0]]]
