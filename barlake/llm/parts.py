"""Encodes texts part by part, each different part once.

A part is a stretch of text that no token can reach out of. Parts are short and
repeat all the time, so their ids are remembered and a text's ids are those of
its parts in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from barlake.llm.words import hash_runs, text_bytes

#: Parts and ids that one Python worker remembers, about 40 MB of them together.
REMEMBERED = 1_000_000
REMEMBERED_IDS = 4_000_000


class PartEncoder:
    """``encode_parts`` gives the ids of each string of a list; ``certain`` says for
    each pair of bytes whether a text may be cut between them."""

    def __init__(self, encode_parts: Callable[[list[str]], list[list[int]]], certain: np.ndarray):
        self.encode_parts = encode_parts
        self.certain = certain
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _places(self, parts: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of the parts with these hashes are remembered, encoding new ones."""
        at = np.searchsorted(self.keys, parts)
        known = np.zeros(len(parts), dtype=bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == parts[at < len(self.keys)]
        if not known.all():
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            found = self.encode_parts([raw[starts[i] : ends[i]].decode() for i in new])
            size = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum()))])
            where = np.searchsorted(self.keys, parts[new])
            self.keys, self.first, self.size = (
                np.insert(old, where, add) for old, add in ((self.keys, parts[new]), (self.first, first), (self.size, size))
            )
            at = np.searchsorted(self.keys, parts)
        return at

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL encodes as the empty text."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        if len(self.keys) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        begins = np.concatenate(([True], self.certain[data[:-1], data[1:]]))
        begins[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        parts, example, which = np.unique(hash_runs(data, starts), return_index=True, return_inverse=True)
        at = self._places(parts, data, starts[example], ends[example])[which]
        size = self.size[at]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], size)]
        offsets = total[np.searchsorted(starts, bounds)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
