"""Joining long texts by their n-grams. All texts are made up."""

from __future__ import annotations

import random

from barlake.llm import ngram_join


def test_long_texts_with_common_phrases_are_compared_only_if_similar(spark, monkeypatch):
    pick = random.Random(3)
    some = lambda n: [f"w{pick.randrange(7)}" for _ in range(n)]
    texts = [some(6000) for _ in range(12)]
    for words in (790, 3190, 5000):
        text = some(words)
        # Of the longer ones, some are cut into more parts than the text that they contain.
        texts += [text, text + some(words // 6), text + some(words // 2)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    similar = {(b, a) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) == 3

    compared, verified = set(), ngram_join.verified

    def watched(*args):
        pairs, links = verified(*args)
        compared.update((r.a, r.b) for r in pairs.collect())
        return pairs, links

    monkeypatch.setattr(ngram_join, "verified", watched)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.join_similar(docs).collect()}
    assert found == {i: dict(similar).get(i, i) for i in range(len(texts))}
    assert compared == similar
