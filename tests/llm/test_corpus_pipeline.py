"""Stages of the corpus job on small made-up documents."""

import os

from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words here", None), (2, "日本", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(rows[:2])


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets int, others string, target int"


def documents(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, "s", len(t or ""), "a", 5, "b", 6) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_missing_languages_are_filled_in_and_other_columns_stay(spark):
    english, french = "the cat and the dog were with them there " * 5, "les chats et une souris avec nous dans cette maison " * 5
    docs, rows = documents(spark, [english, french, english, "12 !", None], ["en", "fr", None, "en", "en"])
    found = sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect()))
    assert found == [rows[0], rows[1], (*rows[2][:2], "en", *rows[2][3:])]


def test_one_document_of_each_group_stays(spark):
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(60))
    docs, rows = documents(spark, [text(1), text(2), text(1), text(1) + " end", "", None])
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 1, 4, 5}


def test_texts_are_not_shuffled_to_keep_one_of_each_group(spark):
    docs, _ = documents(spark, [" ".join(f"w{k % 3}x{j}" for j in range(60)) for k in range(9)])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2}


def test_repeated_rows_and_those_without_an_id_stay_once(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, "d"), (None, "e"), (None, None), (None, None), (2, None), (3, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == len(set(kept)) and set(kept) == set(rows)


def test_secrets_leave_the_texts_and_other_columns_stay(spark):
    docs, rows = documents(spark, ["password=hunter22 here", "nothing", None])
    clean = sorted(map(tuple, corpus_pipeline.without_secrets(spark, docs, "").collect()))
    assert clean[0] == (0, "[secret] here", "en", "s", 13, "a", 5, "b", 6) and clean[1] == rows[1] and clean[2][1] is None


def test_mixed_documents_are_encoded(spark):
    docs, rows = documents(spark, [f"some words {i}" for i in range(40)])
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in corpus_pipeline.encoded(spark, docs, "").collect():
        ids = model.encode(r["text"], add_special_tokens=False).ids
        assert (r["token_ids"], r["decoded"]) == (ids, model.decode(ids, skip_special_tokens=False))
