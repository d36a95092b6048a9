"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal bytes inside Arrow functions, which
return lengths only. A long text is cut where no token can span the cut, so
that neither one call nor its memory grows with the longest text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.fragments import cut_before_spaces, unsafe_before_space
from barlake.llm.tables import adding, read_table

#: Characters encoded in one call, and the length from which a text is cut.
BATCH_CHARS = 1 << 18
PART_CHARS = 1 << 16


class PieceCounter:
    """Counts the pieces of a sentencepiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.unsafe = unsafe_before_space(pieces, "▁") + "▁"
        # The model puts a space before every text; a part that starts with one gives it up.
        self.adds_space = self.model.encode("a b", out_type=str) == self.model.encode("a", out_type=str) + self.model.encode("b", out_type=str)

    def parts(self, text: str) -> list[str]:
        if not self.adds_space:
            return [text]
        first, *rest = cut_before_spaces(text, PART_CHARS, self.unsafe)
        return [first, *(part[1:] for part in rest)]

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


class TokenCounter:
    """Counts the tokens of a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()

    def parts(self, text: str) -> list[str]:
        # White space may merge with white space, so cuts follow other characters only.
        return cut_before_spaces(text, PART_CHARS, "\t\n\v\f\r")

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=4)
def counter(path: str) -> PieceCounter | TokenCounter:
    return PieceCounter(path) if path.endswith(".model") else TokenCounter(path)


def count_texts(texts: pa.Array, model: PieceCounter | TokenCounter) -> list[int]:
    """Tokens of each text; NULL counts as the empty text."""
    totals = [0] * len(texts)
    owners: list[int] = []
    batch: list[str] = []
    chars = 0

    def flush() -> None:
        for owner, n in zip(owners, model.lengths(batch), strict=True):
            totals[owner] += n
        owners.clear()
        batch.clear()

    for row, text in enumerate(texts):
        for part in model.parts(text.as_py() or ""):
            owners.append(row)
            batch.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                flush()
                chars = 0
    flush()
    return totals


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of ``text`` under the tokenizer file ``tokenizer`` (a path
    that every executor can open), without begin, end or padding tokens."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = counter(tokenizer)
        for texts in batches:
            yield pa.array(count_texts(texts, model), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", max_tokens: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``max_tokens``) to every row. A NULL text counts as empty: no bytes, no
    tokens. Rows are kept as they are, repeated ones too; columns of the same
    names are replaced."""
    whole = F.coalesce(docs[text], F.lit(""))
    counted = docs.select(
        *(docs[c] for c in adding(docs, "n_bytes", "n_tokens", "over_limit").columns),
        F.octet_length(whole).cast("long").alias("n_bytes"),
        token_count(whole, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document under the 32k piece model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
