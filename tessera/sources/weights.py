"""Model weights table: versions, the latest version per model key, and saving.

A model version is the set of parameter rows ``(model_key, run_id, layer,
param)`` saved together.  The current version of a key is the run whose rows
have the latest ``saved_at`` (the larger run_id on a tie).  A store keeps one part per
model key and run; saving writes only that part, and the version becomes current by
carrying a ``saved_at`` later than every existing row.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.nn import STORED
from tessera.sources.snapshots import part_label, read_parts, replace_parts
from tessera.sources.tables import SCHEMAS, read_table

WEIGHT_COLUMNS = ["model_key", "run_id", "saved_at", "layer", "kind", "param", "activation",
                  "shape", "data"]
STORE_PARTS = ["model_key", "run_id"]


def latest_versions(weights: DataFrame) -> DataFrame:
    """The current version's rows of every model key."""
    current = (weights.groupBy("model_key")
               .agg(F.max(F.struct("saved_at", "run_id")).alias("_v"))
               .select("model_key", F.col("_v.saved_at").alias("_at"), F.col("_v.run_id").alias("_run")))
    joined = weights.join(current, "model_key")
    return (joined.where((F.col("saved_at") == F.col("_at")) & (F.col("run_id") == F.col("_run")))
            .drop("_at", "_run"))


def latest_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    out = latest_versions(read_table(spark, root, "model_weights"))
    return out.select("model_key", "layer", "param", "run_id", "saved_at", "kind", "activation",
                      "shape", "data")


def layers_from_rows(rows) -> list[dict]:
    """Parameter rows of one version to an ordered layer list with NumPy arrays."""
    layers: dict[int, dict] = {}
    for r in rows:
        layer = layers.setdefault(r["layer"], {"layer": r["layer"], "kind": r["kind"],
                                               "activation": r["activation"]})
        shape = list(r["shape"] or [])
        if r["param"] == "config":
            layer["config"] = shape
        else:
            layer[r["param"]] = np.asarray(r["data"], dtype=np.float64).reshape(shape)
        if r["activation"] is not None:
            layer["activation"] = r["activation"]
    return [layers[k] for k in sorted(layers)]


def load_model(weights: DataFrame, model_key: str) -> list[dict]:
    """Collect the current version of one model key.  Only that model's
    parameter rows reach the driver (a few hundred KB for the models here)."""
    rows = latest_versions(weights.where(F.col("model_key") == model_key)).collect()
    if not rows:
        raise ValueError(f"no saved version of {model_key}")
    return layers_from_rows(rows)


def load_latest_model(spark: SparkSession, root: str, model_key: str) -> list[dict]:
    return load_model(read_table(spark, root, "model_weights"), model_key)


def model_rows(layers: list[dict]) -> list[tuple]:
    """Layer list to ``(layer, kind, param, activation, shape, data)`` rows."""
    out = []
    for i, layer in enumerate(layers):
        for param in STORED:
            if param in layer:
                arr = np.asarray(layer[param], dtype=np.float32)
                out.append((layer.get("layer", i), layer["kind"], param, layer.get("activation"),
                            [int(s) for s in arr.shape], [float(v) for v in arr.ravel()]))
        if "config" in layer or layer["kind"] in ("maxpool", "flatten", "layernorm"):
            out.append((layer.get("layer", i), layer["kind"], "config", layer.get("activation"),
                        [int(s) for s in layer.get("config", [])], []))
    return out


def write_store(spark: SparkSession, weights: DataFrame, path: str) -> None:
    """Lay a weights table out as a store with a part per model key and run."""
    runs = [r[0] for r in weights.select(part_label(STORE_PARTS)).distinct().collect()]
    replace_parts(spark, path, weights.select(*WEIGHT_COLUMNS), STORE_PARTS, runs)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path, SCHEMAS["model_weights"], STORE_PARTS).select(*WEIGHT_COLUMNS)


def save_version(spark: SparkSession, path: str, params: DataFrame, model_key: str,
                 run_id: str) -> None:
    """Save ``params`` (``layer, kind, param, activation, shape, data``) as the
    version of ``model_key`` written by ``run_id``.

    An earlier save by the same run is replaced and every other version is untouched.
    Its ``saved_at`` is later than any row in the store, which makes it the latest
    version.  All this happens at once, when the store's next commit appears.
    """
    last = read_store(spark, path).agg(F.max("saved_at").alias("m")).collect()[0]["m"]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = now if last is None else max(now, last.replace(tzinfo=None) + dt.timedelta(seconds=1))
    new = params.select(F.lit(model_key).alias("model_key"), F.lit(run_id).alias("run_id"),
                        F.lit(stamp).cast("timestamp").alias("saved_at"),
                        "layer", "kind", "param", "activation", "shape",
                        F.col("data").cast("array<float>").alias("data"))
    replace_parts(spark, path, new.select(*WEIGHT_COLUMNS), STORE_PARTS, [f"{model_key}/{run_id}"])


def params_frame(spark: SparkSession, layers: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        model_rows(layers),
        "layer int, kind string, param string, activation string, shape array<int>, data array<float>", verifySchema=False)


LATEST_CHECKPOINT_SQL = """
WITH cur AS (SELECT model_key, max({'s': saved_at, 'r': run_id}) AS v FROM model_weights GROUP BY model_key)
SELECT w.model_key, w.layer, w.param, w.run_id, w.saved_at, w.kind, w.activation, w.shape, w.data
FROM model_weights w JOIN cur ON w.model_key = cur.model_key AND w.saved_at = cur.v.s AND w.run_id = cur.v.r
"""
