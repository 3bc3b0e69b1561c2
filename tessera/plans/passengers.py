"""Passenger manifest jobs: eleven model features, label alignment, numbering.

The feature pipeline runs as one lazy plan: a class-mean fare fill, name
splitting, an honorific-median age fill, derived family columns, category
collapsing and code-point vocabularies, then an exact, seeded validation split.
Its exchanges are the two group statistics, the three vocabularies (tiny,
broadcast by AQE from their measured size) and the split rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import assign_split, value_rank
from tessera.operators.tabular import (collapse_categories, encode_with_vocabularies,
                                       fit_scaler, fit_vocabularies, impute_group_mean, impute_group_median,
                                       standardize_columns, strip_blanks, zip_by_id)
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

SEED = 42
HONORIFICS_KEPT = ["Mr", "Miss", "Mrs", "Master"]
FEATURE_ORDER = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "fare_mean",
                 "honorific", "family_num", "alone"]
FEATURE_COLUMNS = ["passenger_id", *FEATURE_ORDER, "survived", "split"]


def raw_honorific(name_col):
    """Second of at most three parts of ``Family, Honorific. Given``, stripped."""
    return strip_blanks(F.get(F.split(name_col, "[,.]", 3), 1))


def passenger_feature_table(passengers: DataFrame, seed=SEED, with_split: bool = True) -> DataFrame:
    """Eleven numeric features, the label and a train/validation/test split."""
    df = impute_group_mean(passengers, ["pclass"], "fare", "fare_mean")
    df = df.withColumn("honorific", raw_honorific(F.col("name")))
    df = impute_group_median(df, ["honorific"], "age")
    df = (df.withColumn("family_num", F.col("sibsp") + F.col("parch"))
          .withColumn("alone", F.when(F.col("family_num") == 0, 1).otherwise(0))
          .withColumn("honorific", collapse_categories(F.col("honorific"), HONORIFICS_KEPT))
          .withColumn("embarked", F.coalesce(F.col("embarked"), F.lit("missing"))))
    categories = ["sex", "embarked", "honorific"]
    df = encode_with_vocabularies(df, fit_vocabularies(df, categories), categories)
    if not with_split:
        return df.select(*FEATURE_COLUMNS[:-1])
    df = df.withColumn("_labelled", F.col("survived").isNotNull())

    def sizes(n):
        validation = F.floor(n / F.lit(5)).cast("long")
        return [n - validation, validation]

    df = assign_split(df, "passenger_id", ["train", "validation"], sizes, seed, by=["_labelled"],
                      keys=passengers.select("passenger_id", F.col("survived").isNotNull().alias("_labelled")))
    df = df.withColumn("split", F.when(F.col("_labelled"), F.col("split")).otherwise(F.lit("test")))
    return df.select(*FEATURE_COLUMNS)


def passenger_feature_frame(spark: SparkSession, root: str, seed=SEED, with_split: bool = True) -> DataFrame:
    """The feature table as a lazy plan over the manifest (declared schema)."""
    return passenger_feature_table(read_table(spark, root, "passengers"), seed, with_split)


def passenger_scaler_fit_apply(spark: SparkSession, root: str, seed=SEED, stats_path: str | None = None) -> DataFrame:
    """Features standardised by the mean and deviation of the training rows, which are stored as a one-row table for later scoring."""
    features = passenger_feature_frame(spark, root, seed)
    if stats_path is None:
        stats_path = f"{fresh_dir(spark, 'passenger-scaler')}/stats"
    fit_scaler(features.where(F.col("split") == "train"), FEATURE_ORDER).write.parquet(stats_path)
    scaled = standardize_columns(features, spark.read.parquet(stats_path), FEATURE_ORDER)
    return scaled.select("passenger_id", "split", "features", "survived")


FEATURE_SCHEMA = ("passenger_id bigint, pclass int, sex int, age double, sibsp int, parch int, fare double, "
                  "embarked int, fare_mean double, honorific int, family_num int, alone int, survived int, "
                  "split string")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the feature table partitioned by its split column."""
    features.write.mode("overwrite").partitionBy("split").parquet(path)


def passenger_features(spark: SparkSession, root: str, seed=SEED, path: str | None = None) -> DataFrame:
    """Compute the feature table, store it partitioned by split at ``path`` (a
    fresh folder under the checkpoint folder by default) and return it."""
    if path is None:
        path = fresh_dir(spark, "passenger-features")
    write_feature_table(passenger_feature_frame(spark, root, seed), path)
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


def approx_age_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing ages with an approximate per-honorific median (a fixed-size
    quantile sketch per group instead of buffering every age of a group)."""
    df = read_table(spark, root, "passengers").select("passenger_id", "name", "age")
    df = df.withColumn("honorific", raw_honorific(F.col("name")))
    filled = impute_group_median(df, ["honorific"], "age", approximate=True)
    return filled.select("passenger_id", "honorific", F.col("age").alias("filled_age"))


def zip_features_labels(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    """Feature rows and label rows side by side by id; no rows when misaligned."""
    left = passenger_feature_frame(spark, root, seed, with_split=False).drop("survived")
    right = read_table(spark, root, "passengers").select("passenger_id", "survived")
    out = zip_by_id(left, right, "passenger_id")
    return out.select("passenger_id", "pclass", "sex", "age", "fare", "honorific", "family_num",
                      "alone", "survived")


def row_numbering(spark: SparkSession, root: str, first_number: int = 892,
                  lo: int = 10, hi: int = 20) -> DataFrame:
    """Consecutive output numbers for the passengers to be scored, in id order,
    and a position range [lo, hi) flagged."""
    todo = read_table(spark, root, "passengers").where(F.col("survived").isNull()).select("passenger_id")
    ranked = value_rank(todo, "passenger_id", out="_pos")
    return ranked.select(
        "passenger_id",
        (F.col("_pos") + F.lit(first_number)).cast("bigint").alias("number"),
        ((F.col("_pos") >= lo) & (F.col("_pos") < hi)).alias("in_range"))


def append_in_order(parts: list[tuple[str, DataFrame]], order_col: str) -> DataFrame:
    """Append tables by column name (absent columns become NULL), keeping each
    part's order by ``order_col`` and numbering ``position`` across all parts."""
    union = None
    for i, (name, part) in enumerate(parts):
        tagged = part.withColumn("source", F.lit(name)).withColumn("_part", F.lit(i))
        union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)
    ranked = value_rank(union, order_col, by=["_part"], out="_pos", total="_n")
    totals = ranked.groupBy("_part").agg(F.first("_n").alias("_n"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).drop("_n")
    return (ranked.join(offsets, "_part")
            .withColumn("position", (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_n", "_off"))


def ordered_append(spark: SparkSession, root: str) -> DataFrame:
    """Labelled passengers first, then those to be scored, one running position."""
    p = read_table(spark, root, "passengers")
    labelled = p.where(F.col("survived").isNotNull())
    todo = p.where(F.col("survived").isNull())
    out = append_in_order([("train", labelled), ("test", todo)], "passenger_id")
    return out.select("passenger_id", "source", "position")


_HASH_SPLIT = "('0x' || substr(md5('42:split:' || CAST(passenger_id AS VARCHAR)), 1, 8))::BIGINT"

PASSENGER_FEATURES_SQL = f"""
WITH fm AS (SELECT pclass, avg(fare) AS fare_mean FROM passengers GROUP BY pclass),
p1 AS (
  SELECT p.*, fm.fare_mean,
    CASE WHEN regexp_matches(p.name, '[,.]')
         THEN regexp_replace(regexp_extract(p.name, '^[^,.]*[,.]([^,.]*)', 1), '^[ \t]+|[ \t]+$', '', 'g')
    END AS hon_raw
  FROM passengers p LEFT JOIN fm USING (pclass)),
med AS (SELECT hon_raw, median(age) AS med FROM p1 WHERE hon_raw IS NOT NULL GROUP BY hon_raw),
p2 AS (
  SELECT p1.passenger_id, p1.pclass, p1.sex, coalesce(p1.age, round_even(med.med, 0)) AS age,
    p1.sibsp, p1.parch, coalesce(p1.fare, p1.fare_mean) AS fare,
    coalesce(p1.embarked, 'missing') AS emb, p1.fare_mean,
    CASE WHEN hon_raw IN ('Mr', 'Miss', 'Mrs', 'Master') THEN hon_raw ELSE 'other' END AS hon,
    p1.sibsp + p1.parch AS family_num, CASE WHEN p1.sibsp + p1.parch = 0 THEN 1 ELSE 0 END AS alone,
    p1.survived
  FROM p1 LEFT JOIN med USING (hon_raw)),
lab AS (
  SELECT passenger_id, row_number() OVER (ORDER BY h, passenger_id) - 1 AS r, count(*) OVER () AS n
  FROM (SELECT passenger_id, {_HASH_SPLIT} AS h FROM passengers WHERE survived IS NOT NULL))
SELECT p2.passenger_id, p2.pclass,
  CAST(dense_rank() OVER (ORDER BY sex) - 1 AS INTEGER) AS sex,
  p2.age, p2.sibsp, p2.parch, p2.fare,
  CAST(dense_rank() OVER (ORDER BY emb) - 1 AS INTEGER) AS embarked,
  p2.fare_mean,
  CAST(dense_rank() OVER (ORDER BY hon) - 1 AS INTEGER) AS honorific,
  p2.family_num, p2.alone, p2.survived,
  CASE WHEN p2.survived IS NULL THEN 'test' WHEN lab.r < lab.n - lab.n // 5 THEN 'train'
       ELSE 'validation' END AS split
FROM p2 LEFT JOIN lab USING (passenger_id)
"""

ZIP_FEATURES_LABELS_SQL = f"""
SELECT passenger_id, pclass, sex, age, fare, honorific, family_num, alone, survived
FROM ({PASSENGER_FEATURES_SQL})
"""

ROW_NUMBERING_SQL = """
SELECT passenger_id, CAST(891 + row_number() OVER (ORDER BY passenger_id) AS BIGINT) AS number,
  (row_number() OVER (ORDER BY passenger_id) - 1) BETWEEN 10 AND 19 AS in_range
FROM passengers WHERE survived IS NULL
"""

ORDERED_APPEND_SQL = """
SELECT passenger_id, source,
  CAST(row_number() OVER (ORDER BY part, passenger_id) - 1 AS BIGINT) AS position
FROM (SELECT passenger_id, CASE WHEN survived IS NULL THEN 'test' ELSE 'train' END AS source,
             CASE WHEN survived IS NULL THEN 1 ELSE 0 END AS part FROM passengers)
"""


def survival_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of survivors per passenger class and sex among labelled passengers
    (the first look at the label before any model)."""
    p = read_table(spark, root, "passengers").where(F.col("survived").isNotNull())
    return p.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("survived").cast("bigint").alias("survivors"),
        F.avg(F.col("survived").cast("double")).alias("survival_rate"))


SURVIVAL_RATES_SQL = """
SELECT pclass, sex, count(*) AS passengers, CAST(sum(survived) AS BIGINT) AS survivors,
  avg(CAST(survived AS DOUBLE)) AS survival_rate
FROM passengers WHERE survived IS NOT NULL GROUP BY pclass, sex
"""

PASSENGER_SCALER_FIT_APPLY_SQL = f"""
WITH f AS ({PASSENGER_FEATURES_SQL})
SELECT passenger_id, split, [{", ".join(f"(f.{c} - s.{c}_mean) / nullif(s.{c}_sd, 0)" for c in FEATURE_ORDER)}] AS features, survived
FROM f, (SELECT {", ".join(f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_sd" for c in FEATURE_ORDER)} FROM f WHERE split = 'train') s
"""
