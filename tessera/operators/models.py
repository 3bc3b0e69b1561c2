"""Batch scoring of feature vectors with a stored layer list.

The model (a few hundred KB at most) is broadcast once; each task runs the
forward pass in NumPy over whole Arrow batches.  A row with a NULL feature
gets NULL scores instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.functions.kernels import forward


def score_vectors(spark: SparkSession, df: DataFrame, layers: list[dict], features: str,
                  keep: Sequence[str], keep_schema: str) -> DataFrame:
    """Add ``scores array<double>`` from ``features array<double>``."""
    bc = spark.sparkContext.broadcast(layers)
    keep = list(keep)

    def run(batches):
        for pdf in batches:
            feats = pdf[features]
            ok = feats.map(lambda v: v is not None and not any(x is None or x != x for x in v)).to_numpy()
            scores = [None] * len(pdf)
            if ok.any():
                x = np.stack([np.asarray(v, dtype=np.float64) for v in feats[ok]])
                z = forward(bc.value, x)
                for i, row in zip(np.flatnonzero(ok), z):
                    scores[i] = row
            out = pdf[keep].copy()
            out["scores"] = scores
            yield out

    schema = f"{keep_schema}, scores array<double>"
    return df.select(*keep, features).mapInPandas(run, schema)
