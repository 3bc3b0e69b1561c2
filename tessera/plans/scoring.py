"""Batch scoring of the tabular models: passenger survival, house values and
wine quality, each with the current version of its model key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.activations import argmax
from tessera.operators.models import score_vectors
from tessera.plans.housing import housing_feature_table
from tessera.plans.passengers import FEATURE_ORDER, passenger_feature_frame
from tessera.plans.wine import wine_feature_table
from tessera.sources.tables import read_table
from tessera.sources.weights import load_latest_model


def survival_from_scores(scores) -> F.Column:
    """Index of the larger of two outputs (0 on a tie); one output: >= 0.5."""
    return (F.when(F.size(scores) == 1, F.when(scores[0] >= 0.5, 1).otherwise(0))
            .otherwise(argmax(scores)))


def passenger_survival_predictions(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Predictions for every passenger without a label, written as a
    two-column CSV with a header in passenger_id order (at ``csv_path``, a
    fresh folder by default) and returned as read back."""
    feats = passenger_feature_frame(spark, root, with_split=False).where(F.col("survived").isNull())
    feats = feats.select("passenger_id", F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER]).alias("x"))
    layers = load_latest_model(spark, root, "passenger_mlp")
    scored = score_vectors(spark, feats, layers, "x", ["passenger_id"], "passenger_id bigint")
    out = scored.select("passenger_id",
                        F.when(F.col("scores").isNotNull(), survival_from_scores(F.col("scores")))
                        .cast("int").alias("survived"))
    if csv_path is None:
        from tessera.session import fresh_dir
        csv_path = fresh_dir(spark, "passenger-predictions")
    write_predictions(out, csv_path)
    return (spark.read.schema("passenger_id bigint, survived int").option("header", True).csv(csv_path))


def write_predictions(df: DataFrame, path: str) -> None:
    """Two-column CSV with a header, rows in id order (a range-partitioned
    sort, so part files concatenate in order)."""
    df.orderBy("passenger_id").write.mode("overwrite").option("header", True).csv(path)


def housing_value_scoring(spark: SparkSession, root: str) -> DataFrame:
    feats = housing_feature_table(read_table(spark, root, "housing_blocks"), with_split=False)
    layers = load_latest_model(spark, root, "housing_mlp")
    scored = score_vectors(spark, feats, layers, "features", ["block_id", "target"], "block_id bigint, target double")
    pred = F.col("scores")[0]
    return scored.select("block_id", pred.alias("prediction"), F.pow(pred - F.col("target"), 2).alias("squared_error"))


def wine_quality_scoring(spark: SparkSession, root: str) -> DataFrame:
    feats = wine_feature_table(read_table(spark, root, "wine_samples"), with_split=False)
    layers = load_latest_model(spark, root, "wine_mlp")
    scored = score_vectors(spark, feats, layers, "features", ["sample_id", "quality"],
                           "sample_id bigint, quality int")
    predicted = F.when(F.col("scores").isNotNull(), argmax(F.col("scores")))
    return scored.select("sample_id", predicted.alias("predicted"), "quality").withColumn(
        "correct", F.when(F.col("predicted").isNotNull(), F.col("predicted") == F.col("quality")))


def _scoring_sql():
    from tessera.plans import housing, passengers, wine
    from tessera.plans.dense_sql import argmax_sql, dense_scores_sql, features_long_sql
    order = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_ORDER)
    pfeat = f"SELECT passenger_id, [{order}] AS x FROM ({passengers.PASSENGER_FEATURES_SQL}) WHERE survived IS NULL"
    pscores = dense_scores_sql("passenger_mlp", 3, features_long_sql(pfeat, "passenger_id", "x"))
    pred = (f"SELECT p.passenger_id, s.predicted AS survived FROM passengers p LEFT JOIN ({argmax_sql(pscores)}) s "
            f"ON s.id = p.passenger_id WHERE p.survived IS NULL")
    hfeat = housing.HOUSING_FEATURES_SQL
    hscores = dense_scores_sql("housing_mlp", 3, features_long_sql(hfeat, "block_id", "features"))
    hv = (f"SELECT b.block_id, s.z AS prediction, (s.z - b.med_house_value) * (s.z - b.med_house_value) AS squared_error "
          f"FROM housing_blocks b LEFT JOIN ({hscores}) s ON s.id = b.block_id")
    wfeat = wine.WINE_FEATURES_SQL
    wscores = dense_scores_sql("wine_mlp", 2, features_long_sql(wfeat, "sample_id", "features"))
    wq = (f"SELECT w.sample_id, s.predicted, w.quality, CASE WHEN s.predicted IS NOT NULL THEN s.predicted = w.quality END "
          f"AS correct FROM wine_samples w LEFT JOIN ({argmax_sql(wscores)}) s ON s.id = w.sample_id")
    return pred, hv, wq


PASSENGER_SURVIVAL_PREDICTIONS_SQL, HOUSING_VALUE_SCORING_SQL, WINE_QUALITY_SCORING_SQL = _scoring_sql()
