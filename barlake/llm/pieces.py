"""Encoding and decoding with a sentencepiece model of merge type.

Merging always joins the best-scored neighbours first. Whether a row of pieces is
what merging makes of a text can be seen from each two neighbours alone: merged
on their own, they must stay the same two pieces. So the start of a text, up to any
place, has exactly one possible last piece: the one that fits the last piece of the
shorter start before it. An automaton finds the pieces that end at each place, this
test picks the right one, and the ids are read off the table from the end backwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from barlake.llm.parts import PartEncoder
from barlake.llm.tables import adding, read_table
from barlake.llm.words import slices

#: Bytes of text encoded at once, and pairs of pieces whose test is remembered.
SLICE = 1 << 20
PAIRS = 2_000_000
#: How pieces write a space.
SPACE = "▁"


class PieceTable:
    """Encodes strings by a table of last pieces. ``scores`` holds the pieces that
    merging may make, ``ids`` the numbers of those that are in the vocabulary."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int]):
        from ahocorasick import Automaton

        self.scores, self.byte_ids = scores, byte_ids
        # A character may stand in longer pieces only.
        self.symbols = list(scores.keys() | {c for piece in scores for c in piece})
        self.numbers = {s: n for n, s in enumerate(self.symbols)}
        self.known = [[ids[s]] if s in ids else self._bytes(s) for s in self.symbols]
        self.histories: dict[int, tuple[list, list]] = {}
        self.fits: dict[int, bool] = {}
        self.automaton = Automaton()
        for number, symbol in enumerate(self.symbols):
            if self._merge(symbol)[0][-1][1] == symbol:
                self.automaton.add_word(symbol, (len(symbol), number))
        self.automaton.make_automaton()

    def _bytes(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def _merge(self, text: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """Merges ``text`` on its own. Returns what stands at its right edge and at its
        left edge, first and after each merge, each with the score of that merge."""
        row = list(text)
        right, left = [(np.inf, row[-1])], [(np.inf, row[0])]
        while True:
            options = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(row, row[1:])) if a + b in self.scores]
            if not options:
                return right, left
            score, at = max(options)
            row[-at : 2 - at] = [row[-at] + row[1 - at]]
            right.append((score, row[-1]))
            left.append((score, row[0]))

    def _history(self, number: int) -> tuple[list, list]:
        if number not in self.histories:
            self.histories[number] = self._merge(self.symbols[number])
        return self.histories[number]

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether merging the two pieces' text gives the same two pieces: at no time
        may joining their touching edges come before the next merge inside either."""
        rights, lefts = self._history(first)[0], self._history(second)[1]
        i = j = 0
        while True:
            inside_first = rights[i + 1][0] if i + 1 < len(rights) else -np.inf
            inside_second = lefts[j + 1][0] if j + 1 < len(lefts) else -np.inf
            across = self.scores.get(rights[i][1] + lefts[j][1], -np.inf)
            # Of equal scores the merge further left comes first.
            if across > inside_first and across >= inside_second:
                return False
            if i + 1 == len(rights) and j + 1 == len(lefts):
                return True
            if inside_first >= inside_second and i + 1 < len(rights):
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, in which pieces may stand anywhere."""
        # The number of the last piece of each start of the text; -1: a character of no piece.
        last = [-1] * (len(text) + 1)
        fits, width = self.fits, len(self.symbols)
        for end, (size, number) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - size]
            if before >= 0:
                pair = before * width + number
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._stay_apart(before, number)
                if not fit:
                    continue
            last[end] = number
        ids, at = [], len(text)
        while at:
            number = last[at]
            if number < 0:
                ids.extend(reversed(self._bytes(text[at - 1])))
                at -= 1
            else:
                ids.extend(reversed(self.known[number]))
                at -= len(self.symbols[number])
        ids.reverse()
        return ids


class PieceCodec:
    """Encodes and decodes columns of texts with the sentencepiece model in ``path``.

    It must be of merge type, write characters outside its vocabulary as bytes and
    take texts as they are but for a space put before them; others are refused."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.table = PieceTable({p: model.get_score(i) for p, i in pieces.items()}, pieces, byte_ids)
        self.parts = PartEncoder(lambda texts: [self.table.encode(t) for t in texts], self._certain_cuts(pieces))
        self.end = model.eos_id()

        surfaces = [b""] * size
        for piece, i in pieces.items():
            surfaces[i] = piece.encode()
        for b, i in enumerate(byte_ids):
            surfaces[i] = bytes([b])
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_size = np.array([len(s) for s in surfaces], np.int64)
        self.surface_first = np.cumsum(self.surface_size) - self.surface_size
        self.spaced = np.zeros(size, dtype=bool)
        self.spaced[[i for piece, i in pieces.items() if piece[0] == " "]] = True
        self._check(byte_ids)

    def _check(self, byte_ids: list[int]) -> None:
        letters = "".join(chr(c) for c in range(1, 0x3000) if chr(c) != SPACE)
        samples = ["  a  b ", "Some words, 12 or more: naïve 日本.", letters]
        if not (
            all(self.model.is_byte(i) for i in byte_ids)
            and all(self.model.normalize(s) == (SPACE + s).replace(" ", SPACE) for s in samples)
            and self.encode(pa.array(samples)).to_pylist() == self.model.encode(samples)
        ):
            raise ValueError("not a merge-type model with byte pieces that leaves texts as they are")

    @staticmethod
    def _certain_cuts(pieces: dict[str, int]) -> np.ndarray:
        """Pairs of bytes that no piece holds side by side, the second one starting a character."""
        certain = np.ones((256, 256), dtype=bool)
        for piece in pieces:
            raw = list(piece.encode())
            certain[raw[:-1], raw[1:]] = False
        certain[:, 128:192] = False
        return certain

    def encode(self, texts: pa.Array, end_id: bool = False) -> pa.ListArray:
        """The ids of each text, NULL taken as empty, with the end id last if asked for."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        found = self.parts.encode(pc.replace_substring_regex(texts, r"(?s)\A(.)", r" \1"))
        if not end_id:
            return found
        offsets = found.offsets.to_numpy()
        ids = np.insert(found.values.to_numpy(), offsets[1:], self.end)
        return pa.ListArray.from_arrays(pa.array(offsets + np.arange(len(offsets)), pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; NULL decodes as no ids."""
        lists = lists.fill_null([]) if lists.null_count else lists
        ids = lists.flatten().to_numpy()
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        size = self.surface_size[ids]
        total = np.concatenate(([0], np.cumsum(size)))
        joined = self.surface[np.arange(total[-1]) + np.repeat(self.surface_first[ids] - total[:-1], size)]
        bounds = total[np.concatenate(([0], np.cumsum(counts)))]
        texts = pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # bytes that are no characters: the library knows what to show
            return pa.array([self.model.decode(row) for row in lists.to_pylist()], pa.large_string())
        # A space that the first piece brings is the one that encoding put before the text.
        shown = np.flatnonzero(np.diff(bounds))
        spaced = np.zeros(len(lists), dtype=bool)
        spaced[shown] = self.spaced[ids[np.searchsorted(total, bounds[shown], side="right") - 1]]
        return pc.if_else(pa.array(spaced), pc.utf8_slice_codeunits(texts, 1), texts)


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", end_id: bool = True) -> DataFrame:
    """Add ``piece_ids``, the ids of each row's whole text as the ``sentencepiece``
    library gives them without sampling, and ``decoded``, the text they stand for.

    NULL and empty texts have the end id alone, or none without ``end_id``. Every row
    is kept, repeated ones too; columns of the same names are replaced. ``model`` is a
    path that every executor can open."""
    docs = adding(docs, "piece_ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for first, texts in slices(batch.column(text), SLICE):
                ids = pieces.encode(texts, end_id)
                part = batch.slice(first, len(texts))
                columns = [*part.columns, ids, pieces.decode(ids).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "piece_ids", "decoded"])

    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document
    under the 32k piece model, each text closed by the end id."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_pieces(docs, path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
