"""Every saved version of every scoring model, tested on the model's labelled data.

All versions of a model are sent to the tasks together, and each block of rows is decoded
or read once and scored by all of them.  The two digit models share one pass over the
images.  A version's parameters are a few hundred kilobytes; rows are only counted and
summed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.kernels import forward
from tessera.operators.media import map_image_groups, normalized_features
from tessera.plans.housing import housing_feature_table
from tessera.plans.images import digit_images
from tessera.plans.passengers import FEATURE_ORDER, passenger_feature_frame
from tessera.plans.wine import wine_feature_table
from tessera.sources.tables import read_table
from tessera.sources.weights import latest_versions, layers_from_rows

DIGITS = ["digits_fcn", "digits_cnn"]
ERROR = "housing_mlp"
MODELS = [*DIGITS, "passenger_mlp", "wine_mlp", ERROR]


def class_hits(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """1 where the class with the largest score is the label; a single score means class 1 from 0.5 on."""
    found = scores[:, 0] >= 0.5 if scores.shape[1] == 1 else scores.argmax(axis=1)
    return (found == labels).astype(float)


def squared_errors(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    return (scores[:, 0] - target) ** 2


def version_sums(rows: DataFrame, versions: list[tuple[str, list[dict]]], judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(version, rows, total)``: the judged scores of each version, summed over ``rows(x, target)``.

    Rows with a null in ``x`` or ``target`` are left out.
    """
    model = rows.sparkSession.sparkContext.broadcast(versions)

    def run(batches):
        for batch in batches:
            x = np.stack(batch["x"]).astype(float)
            for version, layers in model.value:
                yield pd.DataFrame({"version": [version], "rows": [len(x)], "total": [judge(forward(layers, x), batch["target"].to_numpy()).sum()]})

    whole = rows.where(F.col("target").isNotNull() & ~F.exists("x", lambda v: v.isNull() | F.isnan(v)))
    return _summed(whole.select("x", "target").mapInPandas(run, "version string, rows bigint, total double"))


def image_version_hits(images: DataFrame, versions: list[tuple[str, list[dict]]]) -> DataFrame:
    """As :func:`version_sums`, for labelled digit images, which are decoded once."""
    model = images.sparkSession.sparkContext.broadcast(versions)

    def fn(x, rows):
        x = normalized_features(x, "digits").reshape(x.shape)
        hits = [class_hits(forward(layers, x), rows["label"].to_numpy()) for _, layers in model.value]
        return {"hits": list(np.stack(hits, axis=1))}

    hits = map_image_groups(images, ["label"], "label bigint, hits array<double>", fn).select(F.posexplode("hits").alias("at", "total"))
    names = F.array(*(F.lit(version) for version, _ in versions))
    return _summed(hits.select(names[F.col("at")].alias("version"), F.lit(1).alias("rows"), "total"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("version").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def model_version_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy or error of each version, and which ones are current and best."""
    weights = read_table(spark, root, "model_weights").where(F.col("model_key").isin(*MODELS))
    saved: dict[str, dict[str, list]] = {key: {} for key in MODELS}
    for row in weights.collect():
        saved[row["model_key"]].setdefault(row["run_id"], []).append(row)

    def versions(*keys):
        return [(f"{key}/{run}", layers_from_rows(rows)) for key in keys for run, rows in saved[key].items()]

    def features(frame, target):
        return frame.select(F.col("features").alias("x"), F.col(target).alias("target"))

    passengers = passenger_feature_frame(spark, root, with_split=False).withColumn("features", F.array(*(F.col(c).cast("double") for c in FEATURE_ORDER)))
    tests = []
    if versions(*DIGITS):
        digits = digit_images(read_table(spark, root, "images")).where("split = 'test' and label is not null")
        tests.append(image_version_hits(digits, versions(*DIGITS)))
    for key, rows, judge in (("passenger_mlp", features(passengers, "survived"), class_hits),
                             ("wine_mlp", features(wine_feature_table(read_table(spark, root, "wine_samples"), with_split=False), "quality"), class_hits),
                             (ERROR, features(housing_feature_table(read_table(spark, root, "housing_blocks"), with_split=False), "target"), squared_errors)):
        if versions(key):
            tests.append(version_sums(rows, versions(key), judge))

    current = latest_versions(weights).select("model_key", "run_id").distinct().withColumn("current", F.lit(True))
    known = weights.select("model_key", "run_id").distinct().join(current, ["model_key", "run_id"], "left")
    if tests:
        sums = tests[0]
        for test in tests[1:]:
            sums = sums.union(test)
        known = known.join(sums, F.concat_ws("/", "model_key", "run_id") == F.col("version"), "left")
    else:
        known = known.select("*", F.lit(0).alias("rows"), F.lit(0.0).alias("total"))
    error = F.col("model_key") == ERROR
    value = F.try_divide(F.col("total"), F.col("rows")) * F.when(error, 1).otherwise(100)
    tested = known.select("model_key", "run_id", F.when(error, "mse").otherwise("accuracy").alias("metric"),
                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), value.alias("value"), F.coalesce("current", F.lit(False)).alias("current"))
    group = Window.partitionBy("model_key")
    best = F.when(error, F.min("value").over(group)).otherwise(F.max("value").over(group))
    return tested.withColumn("best", F.coalesce(F.col("value") == best, F.lit(False)))
