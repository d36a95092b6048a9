"""Encoding and decoding of whole texts with a byte-pair tokenizer.

A pair of bytes that stands inside no vocabulary token can never be merged
across, so a text is cut between them for certain. The parts are short and
repeat all the time: each different one is encoded once, on its own, and a
text's ids are those of its parts in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from barlake.llm.parts import PartEncoder
from barlake.llm.tables import adding, read_table
from barlake.llm.words import slices

#: Bytes of text encoded at once, parts given to the library and ids decoded in
#: one call: what the library returns takes about a kilobyte for each part.
SLICE = 1 << 20
PARTS = 4096
DECODED_IDS = 1 << 18


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the other
    bytes, in order, as the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def tokenizer_of(path: str):
    # Spark runs one task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return model


class Encoder(PartEncoder):
    """Encodes columns of texts with the tokenizer in the file ``path``."""

    def __init__(self, path: str):
        self.model = tokenizer_of(path)
        super().__init__(self._encode, self._certain_cuts())

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for i in range(0, len(texts), PARTS)
            for e in self.model.encode_batch_fast(texts[i : i + PARTS], add_special_tokens=False)
        ]

    def _certain_cuts(self) -> np.ndarray:
        """For each pair of bytes, whether a text may be cut between them."""
        inside = np.zeros((256, 256), dtype=bool)
        symbols = byte_of_symbol()
        suffix = getattr(self.model.model, "end_of_word_suffix", None) or ""
        tokens = [bytes(symbols[c] for c in t.removesuffix(suffix) if c in symbols) for t in self.model.get_vocab(False)]
        tokens += [t.content.encode() for t in self.model.get_added_tokens_decoder().values()]
        for token in tokens:
            inside[list(token[:-1]), list(token[1:])] = True
        # No token spans the pair, and the tokenizer must treat its sides alike alone
        # and together: an end-of-word mark, for one, forbids a cut within a word. The
        # letter that follows makes a quote mark the start of "'s", which it may only
        # be if the character before leaves it alone.
        ascii_chars = [chr(b) for b in (9, 10, 13, *range(32, 127))]
        alone = dict(zip(ascii_chars, self._encode(ascii_chars), strict=True))
        pairs = [(a, b) for a in ascii_chars for b in ascii_chars if not inside[ord(a), ord(b)]]
        certain = np.zeros((256, 256), dtype=bool)
        followed = dict(zip(ascii_chars, self._encode([b + "s" for b in ascii_chars]), strict=True))
        both = self._encode([a + b for a, b in pairs]), self._encode([a + b + "s" for a, b in pairs])
        for (a, b), ids, longer in zip(pairs, *both, strict=True):
            certain[ord(a), ord(b)] = ids == alone[a] + alone[b] and longer == alone[a] + followed[b]
        if certain[ord("a"), 32]:
            certain[128:, 32] = ~inside[128:, 32]
        # How a run of white space splits depends on what follows, so it stays with that.
        certain[[9, 10, 11, 12, 13, 32]] = False
        return certain


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _with_column(batch: pa.RecordBatch, first: int, name: str, column: pa.Array) -> pa.RecordBatch:
    part = batch.slice(first, len(column))
    return pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])


def _decoded(model, lists: pa.ListArray) -> pa.Array:
    """The text of each list of ids, some at a time."""
    lists = lists.fill_null([]) if lists.null_count else lists
    done = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
    texts, first = [], 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(done, done[first] + DECODED_IDS, side="right")) - 1)
        part = lists.slice(first, min(last, len(lists)) - first)
        texts += model.decode_batch(part.to_pylist(), skip_special_tokens=False)
        first += len(part)
    return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of each row's whole text as the ``tokenizers``
    library gives them without added special tokens, truncation or padding. With
    ``decode``, add ``decoded`` as well, as ``decode_ids`` does, in the same pass.

    NULL and empty texts have no ids. Every row is kept, repeated ones too; columns
    of the same names are replaced. ``tokenizer`` is a path that every executor can
    open."""
    added = [StructField("token_ids", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decode
    docs = adding(docs, *(f.name for f in added))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column(text), SLICE):
                ids = model.encode(texts)
                columns = [ids, _decoded(model.model, ids)] if decode else [ids]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text that the tokenizer gives for each row's ids,
    special tokens included. NULL decodes as no ids, to the empty text."""
    docs = adding(docs, "decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer_of(tokenizer)
        for batch in batches:
            texts = _decoded(model, batch.column(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, StructType([*docs.schema, StructField("decoded", StringType())]))


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
