"""Removing passages of several lines that other documents have already.

A rolling hash over every two neighbouring lines chooses where chunks begin: where it
is smaller than that of a neighbour.  These places depend on the lines around them
only, so a passage has the same chunks wherever it stands, and any repeated run of
three lines or more has one.  Where passages of 50 words could be shorter than that,
nothing depends on the lines around: a line of 50 words or more is a chunk of its own,
and so are any two neighbouring lines that hold as many together.  Hashes are counted
first, and only the places of those that repeat anywhere in the corpus are kept.  There
the bytes of the later chunk are compared with the first one's, and on from there to
both sides, so that the whole passage goes, edges included.

Defined cases: lines without a word are neither compared nor removed; the occurrence
with the smallest id, then the first in its text, stays; null and empty texts and
rows without an id stay as they are; rows of equal id and text count as one document;
a text of which every line is found elsewhere becomes empty; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import sent, with_ids
from tessera.llm.words import blocks, find_words, hash_spans, mix
from tessera.session import shared_dir

LONG_PASSAGE_WORDS = 50
#: Lines around a chunk that are compared too. The next chunk begins at most two lines on.
AROUND = 2

_CHUNK = "struct<at:int,size:int,hash:long>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, at, size, hash)`` of every chunk; ``at`` counts the text's lines that have a word."""
    for whole in batches:
        for batch in blocks(whole, "text"):
            words = find_words(batch.column("text"))
            data, offsets = words.data, words.offsets
            breaks = np.flatnonzero(data[:offsets[-1]] == 10)
            begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
            end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
            n_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, begin)
            begin, end, n_words = (x[n_words > 0] for x in (begin, end, n_words))
            text = np.searchsorted(offsets, begin, side="right") - 1
            at = np.arange(len(begin)) - np.searchsorted(text, np.arange(len(batch)))[text]
            hashed = hash_spans(data, begin, end)
            pair = np.flatnonzero(text[1:] == text[:-1])
            rolled = np.full(len(begin) + 1, np.uint64(2**64 - 1))
            rolled[pair] = mix(hashed[pair] * np.uint64(3) + hashed[pair + 1])
            long = n_words[pair] + n_words[pair + 1] >= LONG_PASSAGE_WORDS
            begins = pair[long | (rolled[pair] <= rolled[pair + 1]) | (rolled[pair] < rolled[pair - 1])]
            alone = np.flatnonzero(n_words >= LONG_PASSAGE_WORDS)
            line = np.concatenate([begins, alone])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text[line])), pa.array(at[line].astype(np.int32)),
                 pa.array(np.repeat(np.array([2, 1], np.int32), [len(begins), len(alone)])),
                 pa.array(np.concatenate([rolled[begins], mix(hashed[alone])]).view(np.int64))], ["id", "at", "size", "hash"])


def _lines(text: str) -> tuple[list[str], list[int]]:
    """The text's lines, and which of them have a word."""
    lines = text.split("\n")
    return lines, [i for i, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")]


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each wanted chunk and those around it."""
    for batch in batches:
        found = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            lines, worded = _lines(text or "")
            for chunk in wanted:
                low = max(0, chunk["at"] - AROUND)
                around = [lines[i] for i in worded[low:chunk["at"] + chunk["size"] + AROUND]]
                found.append((chunk["hash"], chunk["at"] - low, around))
        hashes, skip, around = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(skip, pa.int32()), pa.array(around, pa.list_(pa.string()))], ["hash", "skip", "around"])


def _without(text: str, repeats: list[dict]) -> str:
    """The text without the lines that equal those of the chunks' first occurrences."""
    lines, worded = _lines(text)
    gone = set()
    for chunk in repeats:
        at, size, skip, around = (chunk[k] for k in ("at", "size", "skip", "around"))
        same = lambda i: 0 <= i - at + skip < len(around) and 0 <= i < len(worded) and lines[worded[i]] == around[i - at + skip]
        if all(map(same, range(at, at + size))):
            low, high = at, at + size
            while same(low - 1):
                low -= 1
            while same(high):
                high += 1
            gone.update(worded[low:high])
    return "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, of the same columns, without passages that stand in an earlier one or earlier in the same text."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    chunks = texts.mapInArrow(_chunks, "id long, at int, size int, hash long")
    repeated = chunks.groupBy(F.col("hash").alias("id")).count().where("count > 1").select("id").checkpoint()
    chunks = with_ids(chunks, "hash", repeated).checkpoint()
    firsts = (chunks.groupBy("hash").agg(F.min(F.struct("id", "at", "size")).alias("first"), F.max(F.struct("id", "at", "size")).alias("last"))
              .where("first != last").select("hash", "first"))
    wanted = firsts.groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct("first.at", "first.size", "hash")).cast(f"array<{_CHUNK}>").alias("wanted"))
    wanted = wanted.checkpoint()
    context = with_ids(texts, "id", wanted.select("id")).join(wanted, "id").select("text", "wanted").mapInArrow(_context, "hash long, skip int, around array<string>")
    later = chunks.join(firsts, "hash").where(F.struct("id", "at", "size") != F.col("first")).select("hash", "id", "at", "size")
    repeats = later.join(context, "hash").groupBy("id").agg(F.collect_list(F.struct("at", "size", "skip", "around")).alias("repeats")).checkpoint()

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    key, body = (f"c{docs.columns.index(c)}" for c in (doc_id, text))

    names = plain.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in names}
            known = batch.column("repeats")
            if known.null_count < len(batch):
                new = columns[body].to_pylist()
                for i in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    new[i] = new[i] if new[i] is None else _without(new[i], known[i].as_py())
                columns[body] = pa.array(new, columns[body].type)
            yield pa.RecordBatch.from_pydict(columns)

    same = plain[key].cast("long") == repeats["id"]
    few = sent(repeats.select("id"))
    if few is None:
        return plain.join(repeats, same, "left").drop("id").mapInArrow(clean, plain.schema).toDF(*docs.columns)
    changed = plain.join(few, same, "left_semi").join(repeats, same).drop("id").mapInArrow(clean, plain.schema)
    return plain.join(few, same, "left_anti").union(changed).toDF(*docs.columns)


def document_lines_removed(spark, sf_dir: str) -> DataFrame:
    """Every document's id and its text without passages found in earlier ones."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
