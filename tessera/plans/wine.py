"""Wine measurement jobs: standardised features, exact 70/20/10 splits, batches,
train-only scaling, integer casts, the Gram matrix and a tiled transpose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import (assign_split, fraction_counts, hash_rank,
                                       value_rank)
from tessera.operators.matrices import gram_matrix
from tessera.operators.tabular import fit_scaler, one_hot, standardize_columns
from tessera.sources.tables import WINE_MEASUREMENTS, read_table

SEED = 42
SPLITS = ["train", "validation", "test"]
FRACTIONS = [0.7, 0.2, 0.1]


def with_splits(wine: DataFrame, seed=SEED, keys: DataFrame | None = None) -> DataFrame:
    return assign_split(wine, "sample_id", SPLITS, fraction_counts(FRACTIONS), seed, keys=keys)


def wine_feature_table(wine: DataFrame, seed=SEED, with_split: bool = True) -> DataFrame:
    """Whole-table sample z-scores, a 10-wide one-hot quality and the split."""
    stats = fit_scaler(wine, WINE_MEASUREMENTS, ddof=1)
    df = standardize_columns(wine, stats, WINE_MEASUREMENTS)
    if not with_split:
        return df.select("sample_id", "features", "quality")
    df = with_splits(df, seed, keys=wine)
    return df.select("sample_id", "features", "quality",
                     one_hot(F.col("quality"), 10).alias("quality_onehot"), "split")


def wine_features(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    return wine_feature_table(read_table(spark, root, "wine_samples"), seed)


def fit_train_scaler(wine_with_split: DataFrame) -> DataFrame:
    """Scaler statistics from the training rows only (no held-out leakage)."""
    return fit_scaler(wine_with_split.where(F.col("split") == "train"), WINE_MEASUREMENTS, ddof=1)


def wine_scaler_fit_apply(spark: SparkSession, root: str, seed=SEED,
                          stats_path: str | None = None) -> DataFrame:
    """Fit on train rows, store the one-row statistics table, apply to all rows."""
    df = with_splits(read_table(spark, root, "wine_samples"), seed)
    stats = fit_train_scaler(df)
    if stats_path is None:
        from tessera.session import fresh_dir
        stats_path = fresh_dir(spark, "wine-scaler")
    stats.write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    out = standardize_columns(df, stats, WINE_MEASUREMENTS)
    return out.select("sample_id", "split", "features")


def wine_integer_casts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements truncated toward zero to int (overflow raises under ANSI
    casting); quality widened to double."""
    w = read_table(spark, root, "wine_samples")
    return w.select("sample_id",
                    F.array(*[F.col(c).cast("int") for c in WINE_MEASUREMENTS]).alias("whole"),
                    F.col("quality").cast("double").alias("quality_double"))


def wine_epoch_batches(spark: SparkSession, root: str, epochs=(1, 2, 3), batch_size: int = 32,
                       seed=SEED) -> DataFrame:
    """Shuffled fixed-size batches of the training rows for several epochs, a
    fresh order per epoch, short tail dropped.  All epochs are ranked in one
    job: rows are replicated per epoch and ranked within each epoch."""
    ids = read_table(spark, root, "wine_samples").select("sample_id")
    train = with_splits(ids, seed).where(F.col("split") == "train").select("sample_id")
    ep = spark.createDataFrame([(int(e),) for e in epochs], "epoch int")
    rows = train.crossJoin(F.broadcast(ep))
    ranked = hash_rank(rows, "sample_id", seed, "batch", F.col("epoch"), by=["epoch"], out="_r",
                       total="_t")
    kept = ranked.where(F.col("_r") < F.floor(F.col("_t") / batch_size) * batch_size)
    return kept.select("epoch", "sample_id",
                       F.floor(F.col("_r") / batch_size).cast("int").alias("batch_id"),
                       F.pmod(F.col("_r"), F.lit(batch_size)).cast("int").alias("pos"))


def table_matmul(spark: SparkSession, root: str) -> DataFrame:
    """G = X^T X over complete samples: the 66 distinct products are summed in
    one pass (partial sums per task, one tiny final aggregate), then mirrored."""
    w = read_table(spark, root, "wine_samples").dropna(subset=WINE_MEASUREMENTS)
    return gram_matrix(w, WINE_MEASUREMENTS)


def table_transpose(spark: SparkSession, root: str, block_size: int = 4096) -> DataFrame:
    """Transpose the measurement table: each measurement becomes a row of its
    values over all samples in id order.  The row is tiled into blocks of
    ``block_size`` consecutive samples, so no row or task holds an unbounded
    array; concatenating a measurement's blocks by ``block`` gives the full
    row."""
    w = read_table(spark, root, "wine_samples")
    ranked = value_rank(w, "sample_id", out="_pos")
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in WINE_MEASUREMENTS)
    long = ranked.select("_pos", F.expr(f"stack({len(WINE_MEASUREMENTS)}, {pairs}) AS (measurement, value)"))
    blocks = (long.withColumn("block", F.floor(F.col("_pos") / block_size).cast("bigint"))
              .groupBy("measurement", "block")
              .agg(F.min("_pos").alias("first_position"),
                   F.array_sort(F.collect_list(F.struct("_pos", "value"))).alias("_v")))
    return blocks.select("measurement", "block", "first_position",
                         F.transform("_v", lambda s: s["value"]).alias("values"))


_X = ", ".join(f"CAST({c} AS DOUBLE)" for c in WINE_MEASUREMENTS)
_Z = ", ".join(f"(CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()) / "
               f"stddev_samp(CAST({c} AS DOUBLE)) OVER ()" for c in WINE_MEASUREMENTS)
_SPLIT_RANK = ("row_number() OVER (ORDER BY ('0x' || substr(md5('42:split:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT, sample_id) - 1")
_SPLIT_CASE = """CASE WHEN r < ((n * 7) // 10) + (CASE WHEN n - ((n * 7) // 10) - ((n * 2) // 10) - (n // 10) > 0 THEN 1 ELSE 0 END) THEN 'train'
  WHEN r < ((n * 7) // 10) + ((n * 2) // 10) + (CASE WHEN n - ((n * 7) // 10) - ((n * 2) // 10) - (n // 10) > 0 THEN 1 ELSE 0 END)
                                            + (CASE WHEN n - ((n * 7) // 10) - ((n * 2) // 10) - (n // 10) > 1 THEN 1 ELSE 0 END) THEN 'validation'
  ELSE 'test' END"""

WINE_FEATURES_SQL = f"""
SELECT sample_id, [{_Z}] AS features, quality,
  [CASE WHEN quality = 0 THEN 1 ELSE 0 END, CASE WHEN quality = 1 THEN 1 ELSE 0 END,
   CASE WHEN quality = 2 THEN 1 ELSE 0 END, CASE WHEN quality = 3 THEN 1 ELSE 0 END,
   CASE WHEN quality = 4 THEN 1 ELSE 0 END, CASE WHEN quality = 5 THEN 1 ELSE 0 END,
   CASE WHEN quality = 6 THEN 1 ELSE 0 END, CASE WHEN quality = 7 THEN 1 ELSE 0 END,
   CASE WHEN quality = 8 THEN 1 ELSE 0 END, CASE WHEN quality = 9 THEN 1 ELSE 0 END] AS quality_onehot,
  {_SPLIT_CASE} AS split
FROM (SELECT *, {_SPLIT_RANK} AS r, count(*) OVER () AS n FROM wine_samples)
"""

WINE_INTEGER_CASTS_SQL = "SELECT sample_id, [" + ", ".join(
    f"CAST(trunc({c}) AS INTEGER)" for c in WINE_MEASUREMENTS) + \
    "] AS whole, CAST(quality AS DOUBLE) AS quality_double FROM wine_samples"

TABLE_MATMUL_SQL = "SELECT i, j, value FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS i, {j} AS j, sum(CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE)) AS value "
    f"FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in WINE_MEASUREMENTS)
    for i, a in enumerate(WINE_MEASUREMENTS) for j, b in enumerate(WINE_MEASUREMENTS)) + ")"

_TRAIN_ROWS = f"(SELECT sample_id FROM (SELECT sample_id, {_SPLIT_RANK} AS r, count(*) OVER () AS n FROM wine_samples) WHERE {_SPLIT_CASE} = 'train')"

WINE_EPOCH_BATCHES_SQL = f"""
SELECT epoch, sample_id, CAST(r // 32 AS INTEGER) AS batch_id, CAST(r % 32 AS INTEGER) AS pos
FROM (
  SELECT e.epoch, t.sample_id,
    row_number() OVER (PARTITION BY e.epoch ORDER BY
      ('0x' || substr(md5('42:batch:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(t.sample_id AS VARCHAR)), 1, 8))::BIGINT,
      t.sample_id) - 1 AS r,
    count(*) OVER (PARTITION BY e.epoch) AS m
  FROM {_TRAIN_ROWS} t CROSS JOIN (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS epoch) e)
WHERE r < (m // 32) * 32
"""

_ZT = ", ".join(
    f"(CAST({c} AS DOUBLE) - avg(CASE WHEN split = 'train' THEN CAST({c} AS DOUBLE) END) OVER ()) / "
    f"stddev_samp(CASE WHEN split = 'train' THEN CAST({c} AS DOUBLE) END) OVER ()" for c in WINE_MEASUREMENTS)

WINE_SCALER_FIT_APPLY_SQL = f"""
SELECT sample_id, split, [{_ZT}] AS features
FROM (SELECT *, {_SPLIT_CASE} AS split
      FROM (SELECT *, {_SPLIT_RANK} AS r, count(*) OVER () AS n FROM wine_samples))
"""

TABLE_TRANSPOSE_SQL = (
    "SELECT measurement, block, min(pos) AS first_position, list(value ORDER BY pos) AS values FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS measurement, CAST((row_number() OVER (ORDER BY sample_id) - 1) // 4096 AS BIGINT) AS block, "
        f"row_number() OVER (ORDER BY sample_id) - 1 AS pos, CAST({c} AS DOUBLE) AS value FROM wine_samples"
        for c in WINE_MEASUREMENTS)
    + ") GROUP BY measurement, block")
