"""Pseudo-likelihood of documents: how well each word is predicted by those on both its sides.

All words of the corpus are counted in hashed buckets, and the buckets are dealt into
classes of about equal weight by falling frequency.  A network sees the two words before
and the two after a masked one and predicts its class; the counts then give the word's share of its
class.  The logarithms of both, summed over all words, score a document.

The network learns from every document once.  Tasks train on their own documents from the
same parameters, a first eighth of the documents, then the rest, and after each round the
parameters are averaged by the number of words that they have seen.

Defined cases: A to Z count as lower case; null, empty and blank texts have no words, a sum
of 0 and no mean; very long texts are read in one go; repeated rows get equal scores; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks, find_words, hash_words

BUCKETS, CLASSES = 1 << 18, 64
#: Buckets that the network tells apart in the context; rarer ones are seen as their class. 0 is no word.
SEEN = 2048
SIDE = (-2, -1, 1, 2)
STATES, BATCH, RATE = 16, 4096, 0.5
#: Of 8 parts of the documents, those that each round learns from.
ROUNDS = ((0, 1), (1, 8))
_ROW = 512


class Words:
    """What the counts give for each bucket: class, number in the context, and log share of the class."""

    def __init__(self, counts: np.ndarray) -> None:
        weight = counts + 0.5
        order = np.argsort(-weight, kind="stable")
        middle = np.cumsum(weight[order]) - weight[order] / 2
        self.kind = np.zeros(BUCKETS, np.int64)
        self.kind[order] = np.minimum(middle / weight.sum() * CLASSES, CLASSES - 1).astype(np.int64)
        self.share = np.log(weight / np.bincount(self.kind, weight, CLASSES)[self.kind])
        self.seen = self.kind + 1 + SEEN
        self.seen[order[:SEEN]] = np.arange(1, SEEN + 1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's bucket, the numbers of the words around it, and each text's first word."""
        words = find_words(texts, lower=True)
        bucket = _buckets(words)
        n = len(bucket)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        seen = self.seen[bucket]
        around = np.zeros((n, len(SIDE)), np.int64)
        for k, step in enumerate(SIDE):
            to, of = (slice(max(0, -step), n - max(0, step)), slice(max(0, step), n - max(0, -step)))
            if n > abs(step):
                around[to, k] = np.where(text[to] == text[of], seen[of], 0)
        return bucket, around, words.first


def _buckets(words) -> np.ndarray:
    return (hash_words(words) >> np.uint64(46)).astype(np.int64)


class Window:
    """The network: a table for each place around the word, a hidden layer, and the classes."""

    def __init__(self, flat: np.ndarray | None = None) -> None:
        rows = len(SIDE) * (SEEN + 1 + CLASSES)
        sizes = [(rows, STATES), (STATES + 1, CLASSES)]
        if flat is None:
            draw = np.random.default_rng(3)
            flat = np.concatenate([draw.normal(0, 0.1, np.prod(s)) for s in sizes])
        self.flat = flat.astype(np.float32)
        cut = rows * STATES
        self.table, self.out = self.flat[:cut].reshape(sizes[0]), self.flat[cut:].reshape(sizes[1])
        self.place = np.arange(len(SIDE)) * (SEEN + 1 + CLASSES)

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probabilities of the classes, the hidden layer, and the table's rows used."""
        rows = around + self.place
        hidden = np.tanh(self.table[rows].sum(axis=1))
        logits = hidden @ self.out[:-1] + self.out[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)), hidden, rows

    def learn(self, around: np.ndarray, kind: np.ndarray) -> None:
        """One step of descent; a row of the table moves by the mean slope of the words that use it."""
        log, hidden, rows = self.predict(around)
        error = np.exp(log)
        error[np.arange(len(kind)), kind] -= 1
        back = (error @ self.out[:-1].T) * (1 - hidden**2)
        self.out[:-1] -= RATE / len(kind) * (hidden.T @ error)
        self.out[-1] -= RATE * error.mean(axis=0)
        flat = rows.ravel()
        order = np.argsort(flat, kind="stable")
        begin = np.flatnonzero(np.diff(flat[order], prepend=-1))
        slope = np.add.reduceat(back[order // len(SIDE)], begin, axis=0)
        count = np.diff(np.append(begin, len(flat)))
        self.table[flat[order][begin]] -= RATE * slope / (count + 20)[:, None]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for whole in batches:
        for batch in blocks(whole, "text"):
            counts += np.bincount(_buckets(find_words(batch.column("text"), lower=True)), minlength=BUCKETS)
    there = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["bucket", "n"])


def _trained(words, start) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task's parameters in rows, multiplied by the number of words that they have seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n = Window(start.value.copy()), 0
        for whole in batches:
            for batch in blocks(whole, "text"):
                bucket, around, _ = words.value.read(batch.column("text"))
                kind = words.value.kind[bucket]
                mixed = np.random.default_rng(len(bucket)).permutation(len(bucket))
                for k in range(0, len(mixed), BATCH):
                    network.learn(around[mixed[k:k + BATCH]], kind[mixed[k:k + BATCH]])
                n += len(bucket)
        if n:
            rows = np.pad(network.flat.astype(np.float64) * n, (0, -len(network.flat) % _ROW)).reshape(-1, _ROW)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), n)), pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())], ["part", "n", "sums"])
    return run


def _averaged(rows: pa.Table) -> pa.Table:
    sums = np.frombuffer(b"".join(rows["sums"].to_pylist()), np.float32).reshape(-1, _ROW).sum(axis=0, dtype=np.float64)
    mean = (sums / rows["n"].to_numpy().sum()).astype(np.float32)
    return pa.table({"part": rows["part"][:1], "mean": pa.array([mean.tobytes()], pa.binary())})


def score_likelihood(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, log_probability, mean_log_probability)`` of every document, learned from all of them."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counted = rows.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    words = context.broadcast(Words(counts))
    flat = Window().flat
    part = F.pmod(F.xxhash64("id"), F.lit(8))
    for low, high in ROUNDS:
        trained = rows.where((part >= low) & (part < high)).select("text").mapInArrow(_trained(words, context.broadcast(flat)), "part long, n long, sums binary")
        means = trained.groupBy("part").applyInArrow(_averaged, "part long, mean binary").toArrow().sort_by("part")
        if len(means):
            flat = np.frombuffer(b"".join(means["mean"].to_pylist()), np.float32)[:len(flat)]
    final = context.broadcast(flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Window(final.value)
        for whole in batches:
            for batch in blocks(whole, "text"):
                bucket, around, first = words.value.read(batch.column("text"))
                log = words.value.share[bucket]
                for k in range(0, len(bucket), BATCH):
                    kind = words.value.kind[bucket[k:k + BATCH]]
                    log[k:k + BATCH] += network.predict(around[k:k + BATCH])[0][np.arange(len(kind)), kind]
                total = np.diff(np.concatenate([[0.0], np.cumsum(log)])[first])
                n = np.diff(first)
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(total), mean], ["doc_id", "n_words", "log_probability", "mean_log_probability"])

    return rows.mapInArrow(run, "doc_id long, n_words long, log_probability double, mean_log_probability double")


def document_likelihood(spark, sf_dir: str) -> DataFrame:
    """Scores all documents by a model of all documents."""
    return score_likelihood(spark.read.parquet(f"{sf_dir}/documents.parquet"))
