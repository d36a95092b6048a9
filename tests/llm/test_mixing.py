"""Mixing of small sources and of documents with columns of any name, on made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from barlake.llm import mixing


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, 20 + i * 7919 % 400, f"s{i % 20}") for i in range(1000)]
    mixed = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, size long, source string"))
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    for r in mixed.groupBy("source").agg(taken, F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 0.03 * r["target"] and r["most"] <= 2


def test_columns_of_the_documents_stay_whatever_their_names(spark):
    schema = "doc_id long, text string, source string, target string, copies string, source_size int, size int, row int"
    rows = [(i, "some words", "a" if i % 3 else None, "kept", "too", i, 7, 8) for i in range(50)]
    got = Counter(map(tuple, mixing.mix_sources(spark.createDataFrame(rows, schema)).collect()))
    assert got and set(got) <= set(rows) and max(got.values()) <= 2
