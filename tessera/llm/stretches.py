"""Token ids of whole Arrow columns, encoding each different stretch of text once.

A stretch begins at a blank after a printable ASCII character and goes up to the next.
The tokenizers used here never join such a blank to what is before it, nor does anything
before it change how the rest is split, so stretches can be encoded one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tessera.llm.pieces import ragged
from tessera.llm.words import hash_spans, text_bytes

#: Beyond so many stretches, a task forgets all that it knows; they are encoded again when they return.
KNOWN = 300_000


class StretchEncoder:
    """Encodes columns of texts, one block after another.

    ``encode`` takes different stretches and returns, for one or more tokenizers, each
    stretch's ids as little-endian 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[list[bytes]]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes, ascending, and where their ids are
        self.ids: list[np.ndarray] = []
        self.first: list[np.ndarray] = []

    def __call__(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, all ids one after another, and where each text's begin, with their number at the end."""
        data, offsets = text_bytes(texts)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        begins = np.zeros(len(data) + 1, np.bool_)
        begins[1:-1] = (data[1:] == 32) & ((data[:-1] - np.uint8(33)) < 94)
        begins[offsets] = True
        start = np.flatnonzero(begins)
        start, end = start[:-1], start[1:]
        hashes, example, back = np.unique(hash_spans(padded, start, end), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new) or not self.ids:
            raw = data.tobytes()
            found = self.encode([raw[a:b].decode() for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist())])
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known, self.slot = known[order], np.concatenate([self.slot, np.arange(len(self.known), len(known))])[order]
            if not self.ids:
                self.ids, self.first = [np.zeros(0, np.int32) for _ in found], [np.zeros(1, np.int64) for _ in found]
            for k, ids in enumerate(found):
                self.ids[k] = np.concatenate([self.ids[k], np.frombuffer(b"".join(ids), "<i4")])
                self.first[k] = np.concatenate([self.first[k], self.first[k][-1] + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        slot = self.slot[np.searchsorted(self.known, hashes)][back]
        at = np.searchsorted(start, offsets)
        result = []
        for ids, first in zip(self.ids, self.first):
            n = first[slot + 1] - first[slot]
            result.append((ids[ragged(first[slot], n)], np.concatenate([[0], np.cumsum(n)])[at]))
        return result
