"""How far the rows to be scored differ from those that a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.passengers import FEATURE_ORDER, PASSENGER_FEATURES_SQL, passenger_feature_frame
from tessera.session import shared_dir


def feature_drift(rows: DataFrame, features: list[str], labelled: Column) -> DataFrame:
    """Counts and means of each feature on both sides of ``labelled``, and the largest distance of their cumulative shares.

    Equal values are counted before anything is ordered.  The counts are then dealt out by ranges
    of values and summed up within each range, on top of the totals of the ranges before it, so
    no task has to see a whole feature.  Null values count on neither side.
    """
    shared_dir(rows.sparkSession)
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    values = rows.select(labelled.alias("labelled"), F.explode(pairs).alias("p")).select("labelled", "p.*").where("value is not null")
    counts = values.groupBy("feature", "value").agg(F.count_if("labelled").alias("a"), F.count_if(~F.col("labelled")).alias("b"))
    dealt = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("feature", "part").agg(F.sum("a").alias("in_a"), F.sum("b").alias("in_b"))
    parts = parts.select("feature", "part", *(F.coalesce(F.sum(f"in_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in "ab"),
                         *(F.sum(f"in_{s}").over(whole).alias(f"all_{s}") for s in "ab"))
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(F.col(f"before_{s}") + F.sum(s).over(within), F.col(f"all_{s}"))
    summed = dealt.join(parts, ["feature", "part"]).withColumn("apart", F.abs(share("a") - share("b")))
    mean = lambda s: F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s))
    found = summed.groupBy("feature").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), mean("a").alias("labelled_mean"), mean("b").alias("scoring_mean"),
                                          F.max("apart").alias("distance"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select("feature", F.coalesce("a", F.lit(0)).alias("labelled_rows"), F.coalesce("b", F.lit(0)).alias("scoring_rows"),
                                                       "labelled_mean", "scoring_mean", "distance")


def passenger_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether a survival model fitted on the labelled passengers suits those to be scored, feature by feature."""
    return feature_drift(passenger_feature_frame(spark, root, with_split=False), FEATURE_ORDER, F.col("survived").isNotNull())


PASSENGER_FEATURE_DRIFT_SQL = f"""
WITH p AS ({PASSENGER_FEATURES_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, survived IS NOT NULL AS known FROM p" for f in FEATURE_ORDER)}),
n AS (SELECT feature, count(v) FILTER (known) AS a, count(v) FILTER (NOT known) AS b, avg(v) FILTER (known) AS mean_a, avg(v) FILTER (NOT known) AS mean_b
      FROM v GROUP BY feature),
s AS (SELECT DISTINCT feature, v, count(*) FILTER (known) OVER w AS a, count(*) FILTER (NOT known) OVER w AS b
      FROM v WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, n.a AS labelled_rows, n.b AS scoring_rows, mean_a AS labelled_mean, mean_b AS scoring_mean,
  CASE WHEN n.a > 0 AND n.b > 0 THEN (SELECT max(abs(s.a / n.a - s.b / n.b)) FROM s WHERE s.feature = n.feature) END AS distance
FROM n
"""
