"""Piece encoding against the sentencepiece library. All texts are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from barlake.llm import parts, pieces

BITS = [" ", "   ", "▁", "a", "th", "e", "ing", "12", "é", "日", "本", "😀", "\n", "\t", "\0", ".", "'s", "<s>", "</s>", "<0x41>", "ション", "한", " "]


@pytest.fixture(scope="module")
def codec():
    return pieces.codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def made_up(n):
    rand = random.Random(5)
    texts = ["".join(rand.choice(BITS) for _ in range(rand.randint(0, 25))) for _ in range(n)]
    return texts + [" " * i + "a" + " " * (40 - i) for i in range(40)] + ["日本語の長い文" * 3000, "x" * 20000, "word " * 9000]


def test_ids_and_texts_equal_the_library(codec, monkeypatch):
    texts = made_up(5000)
    ids = codec.model.encode(texts)
    assert codec.encode(pa.array(texts)).to_pylist() == ids
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == codec.model.decode(ids)
    # The same once parts and tests of pairs are forgotten again and again.
    monkeypatch.setattr(parts, "REMEMBERED", 10)
    monkeypatch.setattr(pieces, "PAIRS", 10)
    for text, expected in list(zip(texts, ids))[:200]:
        assert codec.encode(pa.array([text])).to_pylist() == [expected]


def test_any_ids_decode_as_in_the_library(codec):
    rand = random.Random(6)
    rows = [[rand.randrange(rand.choice([40, 300, 32000])) for _ in range(rand.randint(0, 6))] for _ in range(3000)]
    column = pa.array(rows, pa.list_(pa.int32()))
    assert codec.decode(column).to_pylist() == [codec.model.decode(r) for r in rows]
    assert [codec.decode(column.slice(i, 1)).to_pylist()[0] for i in range(500)] == [codec.model.decode(r) for r in rows[:500]]


def test_rows_stay_and_null_is_empty(spark, codec):
    rows = [(1, None, "x", 1), (1, "", "x", 1), (1, "Two words", "x", 1), (1, "Two words", "x", 1), (None, " ", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, piece_ids int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = [(r["doc_id"], r["text"], r["piece_ids"], r["decoded"]) for r in pieces.encode_pieces(docs, path).collect()]
    encode = lambda t: codec.model.encode(t or "", add_eos=True)
    assert got == [(i, t, encode(t), codec.model.decode(encode(t))) for i, t, *_ in rows]
    assert pieces.encode_pieces(docs.limit(0), path).collect() == []
