"""User extension points: chained transforms and user functions over sample batches.

``pipeline`` chains DataFrame-to-DataFrame steps so training and scoring
share one preparation.  ``map_samples`` runs a user's own function (a custom
decoder, a hand-written forward pass, a feature extractor) over Arrow batches
of samples and declares the schema of what it returns; Spark partitions the
work and the function only ever sees one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def pipeline(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """One transform that applies ``steps`` in order."""
    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df
    return run


def map_samples(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Apply ``fn`` to every batch of samples; ``fn`` returns a pandas frame
    matching ``schema`` (any number of rows per input batch)."""
    src = df.select(*columns) if columns else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out

    return src.mapInPandas(run, schema)
