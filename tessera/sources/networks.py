"""Versions of networks that consist of a layer list and named parameters.

A version is one file with a row per parameter, and the layer list on each row.  Files
are only ever added, and appear under their name when complete, so readers see whole
versions and an interrupted save changes nothing.  The current version of a model is the
one saved last.  Parameters, norm statistics included, keep double precision.
"""

from __future__ import annotations

import json
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.convnets import load_params

NETWORK_SCHEMA = ("model_key string, run_id string, version bigint, layers string, name string, param string, "
                  "shape array<int>, data array<double>")


def save_network(spark: SparkSession, path: str, model_key: str, run_id: str, layers: list[dict], params: dict) -> int:
    """Adds a version with ``params[(name, param)]`` to the store at ``path`` and returns its number."""
    version = time.time_ns()
    rows = [(model_key, run_id, version, json.dumps(layers), name, param, list(np.shape(value)), np.ravel(value).astype(float).tolist())
            for (name, param), value in params.items()]
    spark.createDataFrame(rows, NETWORK_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def network_versions(spark: SparkSession, path: str) -> DataFrame:
    """``model_key, run_id, version`` of every saved version."""
    return spark.read.schema(NETWORK_SCHEMA).parquet(path).select("model_key", "run_id", "version").distinct()


def load_network(spark: SparkSession, path: str, model_key: str, version: int | None = None) -> tuple[list[dict], dict]:
    """Layers and parameters of a version, by default the last one saved."""
    rows = spark.read.schema(NETWORK_SCHEMA).parquet(path).where(F.col("model_key") == model_key)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    rows = rows.where(F.col("version") == version)
    first = rows.select("layers").first()
    if first is None:
        raise ValueError(f"no saved version of {model_key}")
    return json.loads(first["layers"]), load_params(rows)
