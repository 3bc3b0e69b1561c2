"""Words of whole Arrow string columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return.  These are single bytes in UTF-8, so words are found in the
column's bytes.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    data: np.ndarray     #: the texts' bytes, one after another, with 8 zero bytes at the end
    start: np.ndarray    #: first byte of each word
    end: np.ndarray      #: byte after each word
    first: np.ndarray    #: index of each text's first word, and the number of words
    offsets: np.ndarray  #: first byte of each text, and the number of bytes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of the text column, a longer text alone."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; ``lower`` turns A to Z into a to z in ``data``."""
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    if lower:
        padded[(padded - np.uint8(65)) < 26] += np.uint8(32)
    word = np.zeros(len(data) + 2, np.bool_)
    word[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    border = offsets[1:-1]
    inner = border[(border > 0) & (border < len(data))]
    starts[inner] = word[inner + 1]
    ends[inner - 1] = word[inner]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(padded, start, end, np.searchsorted(start, offsets), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``data`` has 8 bytes more than the spans need."""
    eight = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    left = end - start
    hashed = left.astype(np.uint64) * _MULTIPLIER
    rows = np.arange(len(start))
    at = 0
    while len(rows):
        x = eight[start[rows] + at] & _KEEP[np.minimum(left[rows] - at, 8)]
        hashed[rows] = mix((hashed[rows] ^ x) * _MULTIPLIER)
        at += 8
        rows = rows[left[rows] > at]
    return hashed


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)
