"""Toxic documents, by a recurrent network over overlapping windows of words.

Each word enters as four numbers: how much likelier toxic documents are to hold the word
itself, and the first four, first five and last four of its bytes.  These come from counts over labelled
documents.  A bidirectional gated recurrent network reads a window of them, an attention
layer weighs its states, and a logistic layer scores their sum.  Of a document's windows,
which overlap by half, the highest score counts.  Windows without any suspicious word are
all alike and scored once.

Counts come from one half of a bounded sample of labelled documents and the network from
the other half, so that it learns how far counts can be trusted; then all give the counts.

Defined cases: null, empty and blank texts score like a window without suspicious words;
very long texts have more windows; repeated rows get equal scores; without toxic labels,
every score is low; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, training_sample
from tessera.llm.words import blocks, find_words, hash_spans, hash_words, mix

SAMPLE = 20_000
WINDOW, STRIDE = 32, 16
STATES, STEPS, BATCH, RATE = 8, 300, 256, 0.01
#: Documents that a count must have before it speaks, and how often likelier toxic ones must be.
PRIOR, SUSPICIOUS = 8.0, 2.0
INPUTS = 4


class Counts(NamedTuple):
    keys: np.ndarray    #: hashes of suspicious words and parts of words, ascending
    values: np.ndarray  #: their weight in the network's input


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its parts, one column each, and each text's first word."""
    words = find_words(texts, lower=True)
    data, start, end = words.data, words.start, words.end
    parts = [hash_words(words), hash_spans(data, start, np.minimum(end, start + 4)), hash_spans(data, start, np.minimum(end, start + 5)),
             hash_spans(data, np.maximum(start, end - 4), end)]
    return np.stack([mix(p + np.uint64(k)) for k, p in enumerate(parts)], axis=1), words.first


def _different_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in blocks(whole, "text"):
            keys, first = _keys(batch.column("text"))
            text = np.repeat(np.arange(len(batch)), np.diff(first) * INPUTS)
            order = np.lexsort((keys.ravel(), text))
            text, keys = text[order], keys.ravel()[order]
            new = np.ones(len(keys), np.bool_)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            at = pa.array(text[new])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("label").take(at), pa.array(keys[new].view(np.int64))], ["id", "label", "key"])


def _suspicious(rows: pa.Table, toxic: str, all_: str, share: float) -> Counts:
    a, n = rows[toxic].to_numpy().astype(float), rows[all_].to_numpy().astype(float)
    ratio = (a + PRIOR * share) / (n + PRIOR) / max(share, 1e-6)
    keep = (ratio >= SUSPICIOUS) & (a >= 2)
    keys, values = rows["key"].to_numpy()[keep].view(np.uint64), (np.log2(ratio) * share ** 0.25)[keep]
    order = np.argsort(keys)
    return Counts(keys[order], values[order].astype(np.float32))


def _windows(texts: pa.Array, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of all windows that have a suspicious word, and the text of each."""
    keys, first = _keys(texts)
    if not len(keys) or not len(counts.keys):
        return np.zeros((0, WINDOW, INPUTS), np.float32), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(counts.keys, keys), len(counts.keys) - 1)
    inputs = np.zeros((len(keys) + 2 * WINDOW, INPUTS), np.float32)
    inputs[:len(keys)] = np.where(counts.keys[at] == keys, counts.values[at], 0)
    n = np.diff(first)
    each = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), each)
    step = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = first[:-1][text] + step * STRIDE
    loud = np.concatenate([[0], np.cumsum(inputs.any(axis=1))])
    end = np.minimum(start + WINDOW, first[1:][text])
    some = loud[end] > loud[start]
    start, end, text = start[some], end[some], text[some]
    place = start[:, None] + np.arange(WINDOW)
    return inputs[place] * (place < end[:, None])[:, :, None], text


class Network:
    """The recurrent network with its attention, and its gradient, over arrays of windows."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.p = {"in": small(2, INPUTS, 3 * STATES), "back": small(2, STATES, 3 * STATES), "bias": np.zeros((2, 1, 3 * STATES), np.float32),
                  "look": small(2 * STATES, 1)[:, 0], "out": small(2 * STATES, 1)[:, 0], "base": np.zeros(1, np.float32)}

    def run(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The windows' logits, and what the gradient needs."""
        p, s = self.p, STATES
        both = np.stack([x, x[:, ::-1]])
        given = both.reshape(2, -1, INPUTS) @ p["in"] + p["bias"]
        given = given.reshape(2, len(x), WINDOW, 3 * s)
        h, steps = np.zeros((2, len(x), s), np.float32), []
        for t in range(WINDOW):
            a = given[:, :, t]
            past = h @ p["back"]
            gates = 1 / (1 + np.exp(-(a[..., :2 * s] + past[..., :2 * s])))
            z, r = gates[..., :s], gates[..., s:]
            new = np.tanh(a[..., 2 * s:] + r * past[..., 2 * s:])
            steps.append((h, z, r, new, past[..., 2 * s:]))
            h = h + z * (new - h)
        states = np.stack([*(k[0] for k in steps[1:]), h], axis=2)
        states = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        weight = np.exp(np.tanh(states) @ p["look"] * 2)
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nts->ns", weight, states)
        return pooled @ p["out"] + p["base"], (both, steps, states, weight, pooled)

    def gradient(self, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """The parameters' gradient for the logits' errors."""
        p, s, (both, steps, states, weight, pooled) = self.p, STATES, kept
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["base"] = error @ pooled, np.array([error.sum()])
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("ns,nts->nt", d_pooled, states)
        d_look = 2 * weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        bent = np.tanh(states)
        g["look"] = np.einsum("nt,nts->s", d_look, bent)
        d_states = weight[:, :, None] * d_pooled[:, None] + d_look[:, :, None] * p["look"] * (1 - bent**2)
        d_states = np.stack([d_states[:, :, :s], d_states[:, ::-1, s:]])
        d_h = np.zeros_like(steps[0][0])
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, new, past = steps[t]
            d_h = d_h + d_states[:, :, t]
            d_new = d_h * z * (1 - new**2)
            d_z, d_r = d_h * (new - h) * z * (1 - z), d_new * past * r * (1 - r)
            d_in, d_past = np.concatenate([d_z, d_r, d_new], axis=2), np.concatenate([d_z, d_r, d_new * r], axis=2)
            g["in"] += both[:, :, t].transpose(0, 2, 1) @ d_in
            g["back"] += h.transpose(0, 2, 1) @ d_past
            g["bias"] += d_in.sum(axis=1, keepdims=True)
            d_h = d_h * (1 - z) + d_past @ p["back"].transpose(0, 2, 1)
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 11) -> None:
        """Adam over random batches, half of them toxic."""
        draw, m, v = np.random.default_rng(seed), {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}
        sides = [np.flatnonzero(y == k) for k in (0, 1)]
        for step in range(1, STEPS + 1 if all(map(len, sides)) else 1):
            rows = np.concatenate([draw.choice(side, BATCH // 2) for side in sides])
            logits, kept = self.run(x[rows])
            error = (1 / (1 + np.exp(-logits)) - y[rows]) / len(rows)
            for k, slope in self.gradient(error.astype(np.float32), kept).items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.99 * v[k] + 0.01 * slope**2
                self.p[k] = (self.p[k] - RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([1 / (1 + np.exp(-self.run(x[k:k + 2048])[0])) for k in range(0, len(x), 2048)]) if len(x) else np.zeros(0)


def _loudest(counts: Counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's window with the most suspicious words, or a silent one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                x, text = _windows(batch.column("text"), counts)
                best = np.zeros((len(batch), WINDOW, INPUTS), np.float32)
                order = np.argsort(x.sum(axis=(1, 2)), kind="stable")
                best[text[order]] = x[order]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([w.tobytes() for w in best], pa.binary())], ["id", "label", "window"])
    return run


def fit_toxicity(sample: DataFrame) -> tuple[Counts, Network]:
    """Counts and network from ``sample(id, label, text)``, a bounded number of rows."""
    half = F.pmod(F.xxhash64(F.col("id"), F.lit("half")), F.lit(2)) == 0
    counted = sample.mapInArrow(_different_keys, "id long, label int, key long").withColumn("half", half.cast("int"))
    counted = counted.groupBy("key").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"), F.sum(F.col("label") * F.col("half")).alias("half_toxic"), F.sum("half").alias("half_n"))
    counted = counted.where("toxic >= 2").toArrow()
    sizes = sample.agg(F.avg("label"), F.avg(F.when(half, F.col("label")))).first()
    first = _suspicious(counted, "half_toxic", "half_n", sizes[1] or 0.0)
    rows = sample.where(~half).mapInArrow(_loudest(first), "id long, label int, window binary").toArrow().sort_by("id")
    network = Network()
    x = np.frombuffer(b"".join(rows["window"].to_pylist()), np.float32).reshape(-1, WINDOW, INPUTS)
    y = rows["label"].to_numpy()
    quiet = ~x.any(axis=(1, 2))
    network.fit(x, np.where(quiet, 0, y))  # a silent window says nothing of its document's label
    return _suspicious(counted, "toxic", "n", sizes[0] or 0.0), network


def score_toxicity(docs: DataFrame, counts: Counts, network: Network, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` of every document."""
    model = docs.sparkSession.sparkContext.broadcast((counts, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, network = model.value
        silent = network.score(np.zeros((1, WINDOW, INPUTS), np.float32))[0]
        for whole in batches:
            for batch in blocks(whole, "text"):
                x, text = _windows(batch.column("text"), counts)
                score = np.full(len(batch), silent, np.float64)
                np.maximum.at(score, text, network.score(x))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Scores all documents, with a model learned from those labelled."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    counts, network = fit_toxicity(training_sample(docs, labels, labels["toxic"], SAMPLE))
    scored = score_toxicity(docs, counts, network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
