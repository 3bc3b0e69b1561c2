"""How a chain of document filters interacts: what each removes, in every order.

Every document fails some of the filters, so documents fall into cells, one per set of
failed filters.  All subsets of active filters are visited in Gray-code order, where one
filter at a time is switched on or off.  Each cell keeps the number of active filters that
it fails; when that leaves or returns to zero, the cell leaves or rejoins the survivors.
The survivors of each subset are stored, and every step of every order is the difference
of two of them.

Defined cases: a null part counts as the empty string; null or empty texts have no words;
labels that are null or missing count as 0, and repeated labels count as 1 if one of them
is; rows without an id are never copies nor have any; repeated rows count each time, and
rows of one id are no copies of each other; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textcolumns import with_text_columns
from tessera.session import shared_dir

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_COUNTS = ["documents", "good", "toxic"]


def survivors(cells: np.ndarray) -> np.ndarray:
    """Per subset of filters, as a bit mask, the sum of the cells that fail none of them.

    ``cells`` has a row per set of failed filters, likewise as a bit mask.
    """
    masks = np.arange(len(cells))
    failed = np.zeros(len(cells), np.int64)  # active filters that each cell fails
    kept = np.empty_like(cells)
    running, active = cells.sum(axis=0), 0
    kept[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        fails = (masks & toggled) > 0
        active ^= toggled
        if active & toggled:
            running = running - cells[fails & (failed == 0)].sum(axis=0)
            failed[fails] += 1
        else:
            failed[fails] -= 1
            running = running + cells[fails & (failed == 0)].sum(axis=0)
        kept[active] = running
    return kept


def audit(cells: DataFrame, filters: str) -> DataFrame:
    """A row per part, order of the filters and step, from counts per part and set of failed filters.

    ``cells`` has ``part string``, ``failures int`` with bit k set where the k-th letter of
    ``filters`` fails, and the counts ``documents``, ``good`` and ``toxic``.  ``shapley`` is
    what a filter removes, summed over all orders.
    """
    bits = {name: 1 << k for k, name in enumerate(filters)}
    steps = pd.DataFrame([("".join(order), k + 1, sum(bits[x] for x in order[:k]), bits[name])
                          for order in permutations(filters) for k, name in enumerate(order)], columns=["filter_order", "step", "before", "bit"])

    def run(part: tuple, found: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(filters), len(_COUNTS)), np.int64)
        np.add.at(table, found["failures"].to_numpy(), found[_COUNTS].to_numpy())
        kept = survivors(table)
        before, bit = steps["before"].to_numpy(), steps["bit"].to_numpy()
        lost = kept[before] - kept[before | bit]
        fails = kept[0, 0] - kept[bit, 0]
        removed = pd.Series(lost[:, 0])
        return pd.DataFrame({"part": part[0], "filter_order": steps["filter_order"], "step": steps["step"], "kept": kept[before | bit, 0], "removed": removed,
                             "redundant": fails - lost[:, 0], "unique_fails": table[bit, 0], "good_lost": lost[:, 1], "toxic_lost": lost[:, 2],
                             "shapley": removed.groupby(bit).transform("sum")})

    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    return cells.groupBy("part").applyInPandas(run, schema)


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``failures``, a bit each for A to D of :func:`filter_cells`, and ``digest`` of the text."""

    def columns(texts: pa.Array) -> list[pa.Array]:
        failures, digests = [], []
        for data, length in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()):
            words = data.split()  # of bytes, at blanks and the control characters from tab to carriage return
            capitals = len(data) - len(data.translate(None, _CAPITALS))
            failures.append((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 2 * length) << 2
                            | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3)
            digests.append(hashlib.sha256(data).digest())
        return [pa.array(failures, pa.int32()), pa.array(digests, pa.binary())]

    return with_text_columns(docs, text, "failures int, digest binary", lambda: columns)


def filter_cells(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Documents, good and toxic ones per part and set of failed filters.

    The filters: A under 200 words, B under half of the words distinct, C more than 2 %
    capitals, D any of ``# $ % & * |``, E the text of a document with a smaller id.

    Only ids, digests and counts are shuffled, and the smallest id of each text is
    aggregated before, so a text with many copies makes no large group.
    """
    shared_dir(docs.sparkSession)
    rows = text_failures(docs.select(F.col("doc_id").alias("id"), F.coalesce(part, F.lit("")).alias("part"), "text")).drop("text").checkpoint()
    known = rows.where("id is not null")
    first = known.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    known = known.join(first, ["digest", "id"], "left").join(marks, "id", "left")
    known = known.select("part", F.expr("failures + if(first is null, 16, 0)").alias("failures"), "good", "toxic")
    rest = rows.where("id is null").select("part", "failures", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    return known.union(rest).groupBy("part", "failures").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def document_filter_audit(spark, sf_dir: str) -> DataFrame:
    """How the five filters interact on the documents of each source."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(filter_cells(docs, labels, docs["source"]), "ABCDE")
