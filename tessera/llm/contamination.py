"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words; only the words at its ones are hashed,
so a passage is still found when words at its gaps were replaced.  Every place of every
benchmark item and of every document is hashed under each mask.  Where hashes meet, the
item is laid over the document at that offset, and the longest stretch in which enough
words agree is measured; long stretches are leaks.

The benchmark is read in blocks of bounded size, each sent to all tasks, so documents
are neither moved nor joined.

Defined cases: upper and lower case and marks around words make no difference; null or
blank texts and items match nothing; items of up to 12 words leak as a whole, those of
fewer than five only word by word, and these don't cost a document its place;
repeated rows are reported for each id; an item that stands in a document several times
is reported once, with its best stretch; other columns are kept by :func:`remove_leaks`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import sent
from tessera.llm.words import Words, blocks, find_words, hash_spans, mix

#: Five words must agree. Whichever 3 of 12 words or 4 of 16 are replaced, one of these masks still fits.
MASKS = ("11111", "111011", "1101101", "1110101", "111001001")
#: Masks for whole items that are shorter than that.
SHORT_MASKS = ("1", "11", "111", "1111")
#: A leak is a stretch of so many words, or the whole item if it is shorter, of which this share agree.
MIN_WORDS = 12
MIN_SHARE = 0.75
#: Words of benchmark text that are sent to all tasks at a time.
BLOCK_WORDS = 2_000_000

LEAKS = "doc_id long, item_id long, matched_words int, stretch_words int, item_words int, first_word int"

_MARKS = np.zeros(256, np.bool_)
_MARKS[[b for b in range(33, 128) if not chr(b).isalnum()]] = True


def _plain_hashes(words: Words) -> np.ndarray:
    """Hashes of the words without the ASCII marks before and after them."""
    start, end = words.start.copy(), words.end.copy()
    for edge, step, side in ((start, 1, 0), (end, -1, -1)):
        rows = np.arange(len(start))
        while len(rows := rows[(start[rows] < end[rows]) & _MARKS[words.data[edge[rows] + side]]]):
            edge[rows] += step
    return hash_spans(words.data, start, end)


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the mask fits into a text, and the hashes of the words at its ones."""
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= last)
    seed = np.full(len(at), np.uint64(len(mask)))
    for k, one in enumerate(mask):
        if one == "1":
            seed = (seed ^ hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(29)
    return at, mix(seed)


class _Index:
    """Seeds of a block of benchmark items in ascending order, and the items' words."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words = find_words(pc.utf8_lower(pa.array(texts, pa.string())))
        self.ids, self.first, self.hashes = np.array(ids, np.int64), words.first, _plain_hashes(words)
        self.seeds = []
        size = np.repeat(np.diff(self.first), np.diff(self.first))
        for mask in (*SHORT_MASKS, *MASKS):
            at, seed = _seeds(self.hashes, self.first, mask)
            if mask in SHORT_MASKS:
                at, seed = at[size[at] == len(mask)], seed[size[at] == len(mask)]
            if not len(at):
                continue
            order = np.argsort(seed, kind="stable")
            seed, at = seed[order], at[order]
            table = np.zeros(1 << 20, np.bool_)
            table[seed >> np.uint64(44)] = True
            self.seeds.append((mask, seed, at, table))

    def overlays(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, offset)`` of all places where seeds meet; ``offset`` is the item's first word in the text."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, seeds, places, table in self.seeds:
            at, seed = _seeds(hashes, first, mask)
            hit = table[seed >> np.uint64(44)]
            at, seed = at[hit], seed[hit]
            low, high = np.searchsorted(seeds, seed, "left"), np.searchsorted(seeds, seed, "right")
            n = high - low
            at = np.repeat(at, n)
            place = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            item = np.searchsorted(self.first, place, "right") - 1
            text = np.searchsorted(first, at, "right") - 1
            found.append(np.stack([text, item, (at - first[text]) - (place - self.first[item])], axis=1))
        return map(tuple, np.unique(np.concatenate(found), axis=0).tolist())

    def stretch(self, text: np.ndarray, item: int, offset: int) -> tuple[int, int, int] | None:
        """Words that agree, length and beginning of the best long stretch, if there is one."""
        words = self.hashes[self.first[item]:self.first[item + 1]]
        low, high = max(0, -offset), min(len(words), len(text) - offset)
        agree = words[low:high] == text[low + offset:high + offset]
        need = min(MIN_WORDS, len(words))
        if agree.sum() < MIN_SHARE * need:
            return None
        # The longest stretch with MIN_SHARE agreeing is the widest rise of this sum.
        rise = np.concatenate([[0], np.cumsum(agree - MIN_SHARE)])
        ends = np.maximum.accumulate(rise[::-1])[::-1]
        widths = np.searchsorted(-ends, -rise + 1e-9, "right") - 1 - np.arange(len(rise))
        begin = int(np.argmax(widths))
        width = int(widths[begin])
        if width < need:
            return None
        return int(agree[begin:begin + width].sum()), width, low + offset + begin


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds a long stretch of; columns as in ``LEAKS``."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // (5 * BLOCK_WORDS)))
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(_Index([r["id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for whole in batches:
                for batch in blocks(whole, "text"):
                    words = find_words(pc.utf8_lower(batch.column("text")))
                    hashes, best = _plain_hashes(words), {}
                    for text, item, offset in known.overlays(hashes, words.first):
                        got = known.stretch(hashes[words.first[text]:words.first[text + 1]], item, offset)
                        if got and got > best.get((text, item), (0,)):
                            best[text, item] = got
                    if best:
                        row, item = np.array(list(best)).T
                        agreed, width, begin = np.array(list(best.values()), np.int32).T
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id").take(pa.array(row)), pa.array(known.ids[item]), pa.array(agreed), pa.array(width),
                             pa.array(np.diff(known.first)[item].astype(np.int32)), pa.array(begin)],
                            ["doc_id", "item_id", "matched_words", "stretch_words", "item_words", "first_word"])

        leaks = texts.mapInArrow(search, LEAKS)
        found = leaks if found is None else found.union(leaks)
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without benchmark passages, with their own columns; rows without an id stay.

    Items of fewer than five words, such as "yes", are no sign of a leak here.
    """
    leaks = find_leaks(docs, benchmark, doc_id, text).where(F.col("item_words") > len(SHORT_MASKS))
    gone = leaks.select(F.col("doc_id").alias("id")).distinct().checkpoint()
    return docs.join(sent(gone) or gone, docs[doc_id] == gone["id"], "left_anti")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """All benchmark passages in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
