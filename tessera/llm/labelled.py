"""Labelled documents to learn from: a bounded sample, without those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fifth of the documents, chosen by their ids, is never learned from.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: Column, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, label, text)`` of at most ``limit`` labelled documents outside the held-out fold, chosen by a hash of their ids.

    Only the sample's ids and labels are sent to the tasks that read the texts.
    """
    known = labels.select(labels[doc_id].alias("id"), label.cast("int").alias("label")).where(F.col("label").isNotNull() & ~held_out(F.col("id")))
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    texts = docs.select(docs[doc_id].alias("of"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), F.col("of") == F.col("id")).select("id", "label", "text")
