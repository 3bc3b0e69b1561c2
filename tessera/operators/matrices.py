"""Matrices held as tables.

* :func:`gram_matrix` - ``X^T X`` of a tall table (one row per sample, one
  column per feature): each task multiplies its blocks of rows as dense matrices
  and adds the products up; the data is scanned once and only one k x k matrix
  per task is shuffled.
* :func:`matrix_product` - a general product of two matrices in long form
  ``(i, k, value)`` x ``(k, j, value)``: an equi-join on the inner index and a
  sum per ``(i, j)``.  AQE broadcasts the smaller side when its measured size
  allows; otherwise both sides are shuffled on ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(i, j, value)`` of ``X^T X`` with X the given columns as doubles; null where no row has both columns."""
    k = len(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((k, k)), np.zeros((k, k))
        for batch in batches:
            known = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float)
            x = np.stack([c.fill_null(0.0).to_numpy() for c in batch.columns], axis=1)
            total += x.T @ x
            rows += known.T @ known
        i, j = np.indices((k, k)).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (i, j, total.ravel(), rows.ravel())], ["i", "j", "total", "rows"])

    parts = df.select(*(F.col(c).cast("double").alias(f"x{n}") for n, c in enumerate(cols))).mapInArrow(run, "i int, j int, total double, rows double")
    return parts.groupBy("i", "j").agg(F.when(F.sum("rows") > 0, F.sum("total")).alias("value"))


def matrix_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Product of ``left (i, k, value)`` and ``right (k, j, value)``."""
    lhs = left.select("i", "k", F.col("value").alias("a"))
    rhs = right.select("k", "j", F.col("value").alias("b"))
    return (lhs.join(rhs, "k").groupBy("i", "j")
            .agg(F.sum(F.col("a") * F.col("b")).alias("value")))


def to_long(df: DataFrame, row_col: str, cols: Sequence[str]) -> DataFrame:
    """Wide table to long ``(i, k, value)``: row index ``i`` from ``row_col``,
    column index ``k`` from the position in ``cols``."""
    pairs = ", ".join(f"{n}, CAST({c} AS DOUBLE)" for n, c in enumerate(cols))
    return df.select(F.col(row_col).alias("i"),
                     F.expr(f"stack({len(cols)}, {pairs}) AS (k, value)"))
