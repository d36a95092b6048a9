"""Hashes of words and word shingles, computed a column of texts at a time.

A word is a run of characters other than the six ASCII white-space characters
(space and code points 9 to 13). Those are single bytes in UTF-8, so words can
be found in the raw bytes of an Arrow string column without decoding it. A
word's 64-bit hash is a polynomial over its bytes, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words as a pattern, for Spark SQL and for Python.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes hashed in one numpy step. A longer run without white space is taken whole.
PIECE = 1 << 20
#: Bytes of text whose words are held at once; a longer text is a slice of its own.
SLICE = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_ALL_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, PIECE)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size == PIECE:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """The words of some texts, in order: ``hashes``, the byte ranges ``starts``
    to ``ends`` within the joined texts, and ``offsets``: text i has the words
    ``offsets[i]`` to ``offsets[i + 1]``. ``bounds`` are the texts' own byte offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, joined, and each text's offsets; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return joined[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, max_bytes: int = SLICE) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``max_bytes`` each; yields
    the first row and the run."""
    if not len(texts):
        return
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of ``texts``; ``fold_case`` takes A-Z as a-z."""
    data, bounds = text_bytes(texts)
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[bounds] = True
    values = _VALUES[fold_case]
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):
            end = _cut(data, breaks, at, end)
        value = values[data[at:end]]
        inside = value != 0
        edge = breaks[at:end]
        before = np.concatenate(([False], inside[:-1]))
        start = np.flatnonzero(inside & (~before | edge))
        after = np.concatenate((inside[1:] & ~edge[1:], [False]))
        if len(start):
            value *= _powers_of(_BASE, end - at)
            total = np.add.reduceat(value, start)
            hashes.append(mix(total * _powers_of(_INVERSE, end - at)[start]))
            starts.append(start + at)
            ends.append(np.flatnonzero(inside & ~after) + at + 1)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    first = join(starts, np.int64)
    return Words(join(hashes, np.uint64), first, join(ends, np.int64), np.searchsorted(first, bounds), bounds)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs that begin at ``starts`` and end where the next one begins."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + PIECE)))
        high = starts[j] if j < len(starts) else len(data)
        value = _ALL_VALUES[data[low:high]] * _powers_of(_BASE, high - low)
        total = np.add.reduceat(value, starts[i:j] - low)
        out[i:j] = mix(total * _powers_of(_INVERSE, high - low)[starts[i:j] - low])
        i = j
    return out


def _cut(data: np.ndarray, breaks: np.ndarray, at: int, end: int) -> int:
    """The last place up to ``end`` where no word is cut, or the first one after it."""
    for low, high, pick in ((max(at + 1, end - 4096), end, -1), (end, len(data), 0)):
        while low < high:
            stop = min(low + PIECE, high)
            places = np.flatnonzero(breaks[low:stop] | np.isin(data[low:stop], _SPACES))
            if len(places):
                return low + int(places[pick])
            low = stop
    return len(data)


def shingles(words: Words, size: int, short_whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words within each text and their offsets per
    text. With ``short_whole`` a text with fewer words, but some, has all of
    them as its only run; else it has none."""
    hashes, counts = words.hashes, words.counts
    runs = np.maximum(counts - size + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(runs)))
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[first + k])
    if not short_whole:
        return out, offsets
    few = np.flatnonzero((counts > 0) & (counts < size))
    if not len(few):
        return out, offsets
    alone = np.zeros(len(few), dtype=np.uint64)
    for k in range(size - 1):
        has = counts[few] > k
        alone[has] = mix(alone[has] * np.uint64(_BASE) + hashes[words.offsets[few[has]] + k])
    out = np.insert(out, offsets[few], mix(alone + counts[few].astype(np.uint64)))
    runs[few] = 1
    return out, np.concatenate(([0], np.cumsum(runs)))
