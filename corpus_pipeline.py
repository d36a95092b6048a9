"""Prepares a corpus for training: language, near copies, secrets, mix, tokens.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars);
the last one adds the token ids. ``run`` keeps the result of each stage as a
table, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.encoding import encode_texts
from barlake.llm.languages import UNKNOWN, identify_languages, learn_languages
from barlake.llm.mixing import mix_sources
from barlake.llm.ngram_join import join_similar
from barlake.llm.secrets import find_secrets, redact
from barlake.llm.tables import read_table, stored, whole_if_few


#: Rows that Spark hands to Python at a time. Documents may be long, and an executor
#: holds several such batches at once.
BATCH_ROWS = 1000


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` in one, so that no name clashes with one that a stage adds."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("others"))


def unpacked(packed_docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that the documents had before."""
    return packed_docs.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labels teach; a missing label is filled in.
    Those without text or without a letter go. Where no label teaches a language,
    all others stay, as they are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    model = learn_languages(docs)
    if not model.names:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify_languages(packed(docs, "text", "lang"), model).filter(F.col("lang_pred") != UNKNOWN)
    return unpacked(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns, "text", "lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents whose five-word shingles are linked by 80 % similarity, the one
    with the smallest id; documents without an id stay, equal texts among them once.

    Only ids are shuffled. Texts are compared where an id, or its lack, is repeated."""
    copies = stored(join_similar(docs).filter("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(whole_if_few(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.groupBy(F.col("doc_id").alias("repeated_id")).count().filter("count > 1").select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated, same = whole_if_few(repeated), F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, every secret in their texts replaced by a mark."""
    clean = redact(find_secrets(packed(docs, "text", "n_chars"))).withColumn("n_chars", F.length("text").cast("long"))
    return unpacked(clean, docs.columns, "text", "n_chars")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the ids of their texts and what those decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, tokenizer, decode=True)


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_secrets", without_secrets),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
