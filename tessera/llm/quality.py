"""Grades of text quality by cumulative-link regression.

Ratings are ordered grades 0, 1, 2, ...  One weight per hashed trait of a text gives its
worth, and ordered thresholds cut the scale of worths: the probability of a grade above k
is the logistic function of the worth minus threshold k.  The sum of these probabilities is
the expected grade; a single one says how surely a document reaches a grade, for selecting.

Traits are words, their last three bytes, and words said twice in a row, each as the root
of its share of the text.

The model is fitted on at most ``SAMPLE`` rated documents; every document is scored.

Defined cases: null and empty texts have no traits and so the worth 0; documents without a
rating are scored too; repeated rows get equal scores; without ratings, all grades are as likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, training_sample
from tessera.llm.words import blocks, find_words, hash_spans, hash_words, mix

SAMPLE = 10_000
BUCKETS = 1 << 16
STEPS, RATE, DECAY = 150, 0.3, 1e-4


class Grades(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, worth: np.ndarray) -> np.ndarray:
        """The probability of each grade above 0 or more, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - worth[:, None], -30, 30)))


def traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of every trait."""
    words = find_words(texts)
    whole = hash_words(words)
    tail = mix(hash_spans(words.data, np.maximum(words.start, words.end - 3), words.end) + np.uint64(1))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    twice = np.flatnonzero((whole[1:] == whole[:-1]) & (text[1:] == text[:-1]))
    key = np.concatenate([whole, tail, np.zeros(len(twice), np.uint64)]) >> np.uint64(48)
    texts_of = np.concatenate([text, text, text[twice]])
    keys, count = np.unique(texts_of * BUCKETS + key.astype(np.int64), return_counts=True)
    text, bucket = keys // BUCKETS, keys % BUCKETS
    return text, bucket, np.sqrt(count / np.maximum(np.diff(words.first), 1)[text])


def _collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in blocks(whole, "text"):
            text, bucket, value = traits(batch.column("text"))
            begin = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.ListArray.from_arrays(begin, pa.array(bucket.astype(np.int32))),
                 pa.ListArray.from_arrays(begin, pa.array(value.astype(np.float32)))], ["id", "label", "bucket", "value"])


def fit_grades(sample: DataFrame, n_grades: int) -> Grades:
    """Fits ``sample(id, label, text)``, a bounded number of rows, by full-batch descent with momentum."""
    rows = sample.mapInArrow(_collected, "id long, label int, bucket array<int>, value array<float>").toArrow().sort_by("id").combine_chunks()
    thresholds = np.linspace(-1.0, 1.0, n_grades - 1) if n_grades > 2 else np.zeros(1)
    weights = np.zeros(BUCKETS)
    if not len(rows):
        return Grades(weights, thresholds)
    lists = rows["bucket"].combine_chunks()
    bucket, value = lists.flatten().to_numpy(), rows["value"].combine_chunks().flatten().to_numpy().astype(float)
    row = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
    above = rows["label"].to_numpy()[:, None] > np.arange(n_grades - 1)
    pace, seen = np.zeros(BUCKETS), np.zeros(BUCKETS)
    t_pace = np.zeros(n_grades - 1)
    scale = 1 / np.sqrt(np.bincount(bucket, value**2, BUCKETS) + 1)
    for _ in range(STEPS):
        worth = np.bincount(row, weights[bucket] * value, len(rows))
        error = Grades(weights, thresholds).above(worth) - above
        slope = np.bincount(bucket, error.sum(axis=1)[row] * value, BUCKETS) * scale + DECAY * weights
        pace = 0.9 * pace - RATE * slope * scale
        weights = weights + pace
        t_pace = 0.9 * t_pace + RATE * error.mean(axis=0)
        thresholds = np.maximum.accumulate(thresholds + t_pace)
    return Grades(weights, thresholds)


def score_grades(docs: DataFrame, grades: Grades, enough: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, expected_grade, tail_probability, kept)``: kept are those that more likely than not reach grade ``enough``."""
    model = docs.sparkSession.sparkContext.broadcast(grades)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                row, bucket, value = traits(batch.column("text"))
                above = model.value.above(np.bincount(row, model.value.weights[bucket] * value, len(batch)))
                tail = above[:, enough - 1]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= 0.5)],
                                                 ["doc_id", "expected_grade", "tail_probability", "kept"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def document_quality_grades(spark, sf_dir: str) -> DataFrame:
    """Grades all documents: 0 for junk, 1 for sound but toxic text, 2 for sound text."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    sample = training_sample(docs, labels, labels["quality"] * (2 - F.coalesce(labels["toxic"], F.lit(0))), SAMPLE)
    return score_grades(docs, fit_grades(sample, 3)).withColumn("held_out", held_out(F.col("doc_id")))
