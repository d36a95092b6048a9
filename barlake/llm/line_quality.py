"""Quality rules with a cross-document one: lines that many documents share.

Menus, cookie notices and licence lines repeat over the documents of a host.
Each line is normalised and hashed, the different texts that hold it are counted
per host, lines above the limit are taken out of the text, and a document that
loses too many of its words that way is rejected.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import read_table, stored
from barlake.llm.words import WORD, Words, hash_words, mix, shingles, slices, text_bytes

SYMBOLS = "#*$%&|<>"
#: Words in a repeated run.
RUN = 3

_SPACES = " \t\n\v\f\r"
_WORD = re.compile(WORD)
_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, shared_line_words long, text string"
)


def line_hash(words: list[str]) -> int:
    """Hash of a line in lower case with single spaces."""
    digest = hashlib.blake2b(" ".join(words).lower().encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def repeated_lines(text: str) -> int:
    """How many lines with a word repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def without_lines(text: str | None, shared: list[int] | None) -> tuple[str | None, int]:
    """``text`` without the lines whose hashes are ``shared``, and the words in these."""
    if not text or not shared:
        return text, 0
    left, lost, hashes = [], 0, set(shared)
    for line in text.split("\n"):
        words = line.split()
        if words and line_hash(words) in hashes:
            lost += len(_WORD.findall(line))
        else:
            left.append(line)
    return "\n".join(left), lost


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different line hashes of each text."""
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            lines = [sorted({line_hash(w) for x in (text or "").split("\n") if (w := x.split())}) for text in texts.to_pylist()]
            keys = [batch.column(c).slice(first, len(texts)) for c in ("host", "content")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(lines, pa.list_(pa.int64()))], names=["host", "content", "lines"])


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a run of three found twice or more in it."""
    runs, offsets = shingles(words, RUN, short_whole=False)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    _, which, n = np.unique(mix(runs + mix(owner + np.uint64(1))), return_inverse=True, return_counts=True)
    first = np.arange(len(runs)) + np.repeat(words.offsets[:-1] - offsets[:-1], np.diff(offsets))
    first = first[n[which] > 1]
    covered = np.zeros(len(words.hashes), dtype=bool)
    for k in range(RUN):
        covered[first + k] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[words.offsets])


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, dtype=bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            words = hash_words(texts)
            data, bounds = text_bytes(texts)
            per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
            spaces = (data == 32) | ((data >= 9) & (data <= 13))
            whole = texts.to_pylist()
            shared = batch.column("shared").slice(first, len(texts)).to_pylist()
            left = [without_lines(text, lines) for text, lines in zip(whole, shared, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(words.counts, pa.int64()),
                    pa.array(per_text(((data & 0xC0) != 0x80) & ~spaces), pa.int64()),
                    pa.array(per_text(symbol[data]), pa.int64()),
                    pa.array([repeated_lines(text or "") for text in whole], pa.int64()),
                    pa.array(repeated_words(words), pa.int64()),
                    pa.array([n for _, n in left], pa.int64()),
                    pa.array([text for text, _ in left], pa.string()),
                ],
                names=[
                    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "shared_line_words", "text",
                ],
            )


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_docs_per_host: int = 10,
    min_words_left: float = 0.5,
    max_share: float = 0.05,
) -> DataFrame:
    """Facts, a verdict and the text without shared lines for every row of ``docs``.

    A line is shared if more than ``max_share`` of the different texts of its host
    hold it, and more than ``max_docs_per_host`` of them. A row fails the base rules
    with fewer than 50 words or with over half of its words in repeated runs. It is
    depleted if less than ``min_words_left`` of its words remain without the shared
    lines. NULL and empty texts have no words and fail the base rules; rows with a
    NULL host share one. Equal texts of a host count once and get the same verdict.
    Returns doc_id, the facts of the whole text, ``base_failed``, ``kept``,
    ``shared_line_words`` and ``text``."""
    wanted = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(host).alias("host"), F.xxhash64(host, text).alias("content")
    )
    lines = wanted.select("host", "content", "text").mapInArrow(_lines, "host long, content long, lines array<long>")
    texts = stored(lines.dropDuplicates(["content"]), "line-hashes")
    limits = texts.groupBy("host").agg((F.count(F.lit(1)) * max_share).alias("most"))
    each = texts.select("host", "content", F.explode("lines").alias("line"))
    often = each.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_docs_per_host)
    shared = stored(often.join(limits, "host").filter("n > most").select("host", "line"), "shared-lines")
    lost = each.join(shared, ["host", "line"], "left_semi").groupBy("content").agg(F.collect_list("line").alias("shared"))
    facts = wanted.join(lost, "content", "left").select("doc_id", "text", "shared").mapInArrow(_facts, _SCHEMA)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("shared_line_words")
    return facts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (left >= min_words_left * F.col("n_words"))).alias("kept"),
        "shared_line_words",
        "text",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality facts, verdict and text without shared lines of every document, its
    source standing for the host."""
    return judge_quality(read_table(spark, root, "documents"))
