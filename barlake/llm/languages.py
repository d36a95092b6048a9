"""Language identification that allows for documents in several languages.

Every word has a likelihood under each language, from the frequencies of its
letter n-grams there. A document is taken as a mixture: expectation
maximisation estimates which share of its words comes from each language, for
sets of one, two and more languages, and the set with the best likelihood after
a penalty for its size is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import adding, read_table
from barlake.llm.words import slices, text_bytes

#: n-grams are counted in so many cells, so that a model's size depends on the
#: number of languages alone.
CELLS = 1 << 16
#: Added to each cell's count.
SMOOTHING = 0.5
#: Steps of expectation maximisation for each set.
STEPS = 8
#: A further language must raise the log likelihood by this times log(words + 1).
PENALTY = 3.0
#: Answer for a text without letters.
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """ASCII letters in lower case and the bytes of other characters stand for
    themselves, all else for a gap between words."""
    table = np.zeros(256, dtype=np.uint32)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram cell of each letter (the letter and up to three before it in its
    word), where words begin among the letters, and each text's first word."""
    data, bounds = text_bytes(texts)
    letter = _LETTERS[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[bounds] = True
    code, before = letter.copy(), letter
    for k in range(1, 4):
        # A gap or a new text ends the reach of the letters before it.
        before = np.concatenate((np.zeros(1, np.uint32), before[:-1]))[: len(data)]
        before[new_text[:-1]] = 0
        code += before << np.uint32(8 * k)
        if k < 3:
            before = np.where(letter == 0, np.uint32(0), before)
    at = np.flatnonzero(letter)
    begins = new_text[:-1].copy()
    begins[1:] |= letter[:-1] == 0
    words = np.flatnonzero(begins[at])
    cells = (code[at] * np.uint32(2654435761)) >> np.uint32(16)
    return cells.astype(np.int64), words, np.searchsorted(at[words], bounds)


@dataclass(frozen=True)
class LanguageModel:
    """``names`` of the languages and the log frequency of each n-gram cell in each."""

    names: tuple[str, ...]
    log_frequency: np.ndarray

    def word_likelihoods(self, cells: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Each word's likelihood under each language, the best one being 1."""
        log = np.add.reduceat(self.log_frequency[cells], words, axis=0)
        return np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -30)).astype(np.float32)


def _mixture(like: np.ndarray, owner: np.ndarray, first: np.ndarray, n: np.ndarray, share: np.ndarray, steps: int):
    """Shares of the languages in each text and the log likelihood of its words."""
    for _ in range(steps):
        part = like * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / n[:, None]
    total = np.log(np.maximum((like * share[owner]).sum(axis=1), 1e-30))
    return share, np.add.reduceat(total, first)


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """For each text the share of each language; all zero without a word."""
    result = np.zeros((len(texts), len(model.names)), dtype=np.float32)
    cells, words, offsets = grams(texts)
    n = np.diff(offsets)
    some = np.flatnonzero(n)
    if not len(some) or not model.names:
        return result
    like = model.word_likelihoods(cells, words)
    n, first = n[some], offsets[:-1][some]
    owner = np.repeat(np.arange(len(some)), n)
    even = np.full((len(some), len(model.names)), 1 / len(model.names), dtype=np.float32)
    full, _ = _mixture(like, owner, first, n, even, STEPS)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, chosen, gained = np.full(len(some), -np.inf), full, 1
    for size in range(1, len(model.names) + 1):
        start = np.where(rank < size, np.maximum(full, 1e-6), 0).astype(np.float32)
        start /= start.sum(axis=1, keepdims=True)
        share, fit = _mixture(like, owner, first, n, start, 0 if size == 1 else STEPS)
        fit = fit - PENALTY * (size - 1) * np.log(n + 1)
        chosen = np.where((fit > best)[:, None], share, chosen)
        gained = size if (fit > best).any() else gained
        best = np.maximum(best, fit)
        if size > gained + 1:  # two larger sets in a row suit no text better
            break
    result[some] = chosen
    return result


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of every language over all rows with a text and a label.

    The counts are summed on the executors; the driver gets at most ``CELLS``
    numbers for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).dictionary_encode()
            for code, name in enumerate(labels.dictionary.to_pylist()):
                own = batch.column(0).filter(pa.compute.equal(labels.indices, code))
                for _, texts in slices(own):
                    seen = np.bincount(grams(texts)[0], minlength=CELLS)
                    totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            cells = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(seen[cells], pa.int64())],
                names=["lang", "cell", "n"],
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = tuple(sorted(counts["lang"].unique()))
    table = np.full((CELLS, len(names)), SMOOTHING)
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[own["cell"], k] += own["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32) if names else table)


def language_shares(text: Column, model: LanguageModel) -> Column:
    """Languages of a text and their shares, the largest first."""

    @F.arrow_udf("array<struct<lang:string,share:float>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        max_bytes = max(1 << 16, (1 << 22) // max(4, len(model.names)))
        names = pa.array(model.names, pa.string())
        for texts in batches:
            parts = [mixtures(part, model) for _, part in slices(texts, max_bytes)]
            shares = np.concatenate(parts) if parts else np.zeros((0, len(model.names)), np.float32)
            order = np.argsort(-shares, axis=1, kind="stable")
            ranked = np.take_along_axis(shares, order, axis=1)
            held = ranked > 0
            items = pa.StructArray.from_arrays(
                [names.take(pa.array(order[held])), pa.array(ranked[held], pa.float32())], names=["lang", "share"]
            )
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(held.sum(axis=1)))), pa.int32()), items)

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``languages`` (each with its share of the words, largest first),
    ``lang_pred`` (the first) and ``score`` (its share, 0 to 1).

    A text that is NULL, empty or without a letter has no languages, ``und`` and
    score 0, and so has every text under a model that learned from no rows. Equal
    shares go to the language first by name. Columns of the same names are replaced."""
    docs = adding(docs, "languages", "lang_pred", "score")
    has_letter = F.coalesce(F.regexp_like(docs[text], F.lit(r"\p{L}")), F.lit(False))
    found = docs.select("*", language_shares(docs[text], model).alias("languages"))
    return found.withColumn("languages", F.when(has_letter, F.col("languages")).otherwise(F.array())).select(
        "*",
        F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce(F.get("languages", F.lit(0))["share"].cast("double"), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.filter(docs["doc_id"].isNotNull() & ~held_out(docs["doc_id"])))
    return identify_languages(docs.select("doc_id", "text", held_out(docs["doc_id"]).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )
