"""Corpus operators against plain Python on small rows, odd ones included.

All texts, credentials and addresses here are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import encoding, languages, line_quality, mixing, ngram_join, secrets, token_counts, url_filter, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i * 7919 % 1009}" for i in range(400))
#: NULL, empty, blank, one word, long, repeated, non-ASCII and control characters.
ODD = [
    None, "", "  \n\t ", "one", PROSE, PROSE, "a a a a a a a", "Zoë été 日本 語 😀 naïve", "x\x00y z  w ",
    "<|endoftext|> it's  we'll\n\n!? 12", "line one\nline one\nline two", "ab" * 3000, " ▁ a  b ",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, size string, host string, label int"


def odd_docs(spark, texts=tuple(ODD)):
    rows = [(i, t, "en", "s", 1, "x", "h", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None, None)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_token_counts_equal_whole_texts(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = by_id(token_counts.with_token_counts(odd_docs(spark), path), "n_bytes", "n_tokens", "over_limit")
    for i, text in enumerate(ODD):
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)
    monkeypatch.setattr(token_counts, "PART_CHARS", 5)
    texts = [*(t or "" for t in ODD), "a   b    c  ", "word  " * 9, "x ▁ y ▁▁  z"]
    assert token_counts.count_texts(pa.array(texts), token_counts.PieceCounter(path)) == [len(model.encode(t)) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(spark, name):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer(name))
    docs = encoding.decode_ids(encoding.encode_texts(odd_docs(spark), tokenizer(name)), tokenizer(name))
    got = by_id(docs, "token_ids", "decoded")
    for i, text in enumerate(ODD):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, model.decode(ids, skip_special_tokens=False))


def quality_of(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {j + k for j in range(len(words) - 2) if runs[tuple(words[j : j + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_facts_and_shared_lines(spark):
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = by_id(line_quality.judge_quality(odd_docs(spark)), *facts)
    assert all(got[i] == quality_of(text) for i, text in enumerate(ODD))
    menu = " ".join(f"menu{i}" for i in range(40))
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{own(i, 20 if i < 5 else 60)}", "h") for i in range(8)]
    docs = spark.createDataFrame([*rows, (9, f"{menu}\n{own(9, 20)}", "other")], "doc_id long, text string, source string")
    kept = by_id(line_quality.judge_quality(docs, max_docs_per_host=5), "kept")
    assert {i for i, (k,) in kept.items() if k} == {5, 6, 7, 9}


def test_known_secrets_and_entropy(spark):
    key = "q7Rt2LmX9vKc4ZpW8sYd1NhB6"
    texts = [
        'api_key = "abcdef123"', "token: a", "token=token:abcdefgh", "AKIA" + "A1B2" * 5, "é" * 3 + "0123456789abcdef" * 2,
        f"see {key} there", "see 123e4567-e89b-12d3-a456-426614174000 there", "the/path/to/some/long/folder", None, "",
        "PASSWORD:'hunter22' secret=zzzzzz " * 300,
    ]
    got = by_id(secrets.find_secrets(odd_docs(spark, texts)).withColumn("spans", secrets.span_text(F.col("secrets"))), "spans")
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    for i, text in enumerate(texts):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found += [(4, 3, 4 + len(key))] if key in text else []
        assert got[i][0] == ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)), text[:60]
    clean = by_id(secrets.redact(secrets.find_secrets(odd_docs(spark, texts))), "text")
    assert clean[5] == ("see [secret] there",) and clean[7] == (texts[7],) and clean[8] == (None,)
    assert clean[10] == ("[secret]' [secret] " * 300,)


def test_url_rules_and_terms(spark):
    urls = {
        "http://WWW.Example.org/es/1?x": ("block", "example.org/es/"), "http://a.org/x": ("allow", "org/"), "http://notorg/x": ("allow", None),
        "https://example.org/en/12#a": ("block", "example.org/en/1"), "http://casino-win.net/": ("block", None),
        "http://essex.net/free": ("allow", None), "http://free-bets.net/": ("block", None), "http://free.free.net": ("allow", None),
        "mailto:x": ("allow", None), None: ("allow", None), "": ("allow", None),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, label string")
    rows = url_filter.filter_urls(pages).collect()
    assert {r["url"]: (r["verdict"], r["rule"]) for r in rows} == urls and all(r["label"] == "kept" for r in rows)


def test_nearest_by_product_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (3000, 12))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [1, None]), (None, [1]), (3, vectors[3].tolist())]
    found = vector_search.nearest_by_product(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, k=7)
    expected = set()
    for q in range(0, 3000, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:7]
        expected |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_join_similar_equals_brute_force(spark, size, percent):
    rng = np.random.default_rng(7)
    texts = list(ODD)
    for _ in range(6):
        base = [f"w{x}" for x in rng.integers(0, 900, 80)]
        for edits in (0, 0, 1, 2, 3, 4, 5):
            copy = list(base)
            for place in rng.integers(0, 80, edits):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = by_id(ngram_join.join_similar(odd_docs(spark, texts), size, percent), "n_shingles", "component_id")
    assert {i: got[i] for i in sets} == {i: (len(s), smallest[i]) for i, s in sets.items()}


def test_languages_and_mixtures(spark):
    english, french = "the cat and the dog were with them there", "les chats et une souris avec nous dans cette maison"
    train = spark.createDataFrame([(english * 5, "en"), (french * 5, "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = languages.learn_languages(train)
    texts = ["the dog and the cat", "une maison avec les chats", None, "", "12 — !", (english + " " + french + " ") * 20]
    got = by_id(languages.identify_languages(odd_docs(spark, texts), model), "lang_pred", "score", "languages")
    assert [got[i][0] for i in range(5)] == ["en", "fr", "und", "und", "und"]
    assert {x["lang"] for x in got[5][2]} == {"en", "fr"} and all(0 <= s <= 1 for _, s, _ in got.values())
    nothing = languages.learn_languages(train.limit(0))
    assert {p for (p,) in by_id(languages.identify_languages(odd_docs(spark), nothing), "lang_pred").values()} == {"und"}


def test_mix_meets_targets(spark):
    rows = [(i, i % 9 + 1, ("a", "b", None, "c")[min(i % 8, 3)]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string")
    got = mixing.with_copies(docs)
    again = mixing.with_copies(docs.repartition(7)).collect()
    assert sorted(map(tuple, got.drop("source").collect())) == sorted((r[0], r[1], *r[3:]) for r in map(tuple, again))
    sums = {r["source"]: r for r in got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    total = sum(size for _, size, _ in rows)
    assert sum(r["target"] for r in sums.values()) == pytest.approx(1.5 * total)
    for r in sums.values():
        assert r["taken"] == pytest.approx(r["target"], rel=0.05) and r["target"] <= 2 * r["size"] + 1e-6


