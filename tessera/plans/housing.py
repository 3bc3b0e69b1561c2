"""Housing block jobs: population z-scores with a ceil(20%) hold-out, activation
and polynomial feature columns, generated and seeded tensor tables, and
closed-form full-batch gradient descent from one pass of sufficient statistics."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import random as R
from tessera.functions.activations import ACTIVATIONS
from tessera.operators.ranking import assign_split, holdout_counts, value_rank
from tessera.operators.tabular import fit_scaler, standardize_columns
from tessera.sources.tables import HOUSING_INPUTS, read_table

SEED = 42
WIDTH = len(HOUSING_INPUTS)


def housing_feature_table(blocks: DataFrame, seed=SEED, with_split: bool = True) -> DataFrame:
    stats = fit_scaler(blocks, HOUSING_INPUTS, ddof=0)
    df = standardize_columns(blocks, stats, HOUSING_INPUTS)
    if not with_split:
        return df.select("block_id", "features", F.col("med_house_value").alias("target"))
    df = assign_split(df, "block_id", ["train", "test"], holdout_counts(0.2), seed, keys=blocks)
    return df.select("block_id", "features", F.col("med_house_value").alias("target"), "split")


def housing_features(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    """Population-statistics z-scores of the eight inputs; ceil(0.2 n) test rows."""
    return housing_feature_table(read_table(spark, root, "housing_blocks"), seed)


def activation_values(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    """Each standard activation applied to the standardised median income."""
    f = housing_feature_table(read_table(spark, root, "housing_blocks"), seed, with_split=False)
    f = f.select("block_id", F.col("features")[0].alias("x"))
    return f.select("block_id", "x", *[fn(F.col("x")).alias(name) for name, fn in ACTIVATIONS.items()])


def polynomial_features(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    b = read_table(spark, root, "housing_blocks").select("block_id", F.col("med_inc").alias("x"))
    x = F.col("x")
    return b.select("block_id",
                    F.array(*[F.pow(x, F.lit(float(k))) for k in range(1, degree + 1)]).alias("powers"),
                    F.sin(x).alias("sin_x"), F.exp(x).alias("exp_x"), F.sqrt(x).alias("sqrt_x"))


def generated_tensor_table(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Constant, evenly spaced and identity rows shaped like the feature rows."""
    ids = read_table(spark, root, "housing_blocks").select(F.col("block_id").alias("id"))
    ranked = value_rank(ids, "id", out="r")
    k = F.sequence(F.lit(0), F.lit(width - 1))
    rows = ranked.select("id", F.explode(F.array(
        F.struct(F.lit("ones").alias("kind"), F.array_repeat(F.lit(1.0), width).alias("values")),
        F.struct(F.lit("zeros").alias("kind"), F.array_repeat(F.lit(0.0), width).alias("values")),
        F.struct(F.lit("arange").alias("kind"),
                 F.transform(k, lambda i: (F.col("r") * width + i).cast("double")).alias("values")),
        F.struct(F.lit("linspace").alias("kind"),
                 F.transform(k, lambda i: i.cast("double") / F.lit(float(width - 1))).alias("values")),
    )).alias("t")).select("t.kind", "id", "t.values")
    eye = (spark.range(width).select(F.lit("identity").alias("kind"), F.col("id"),
                                     F.transform(k, lambda i: F.when(i == F.col("id"), 1.0).otherwise(0.0))
                                     .alias("values")))
    return rows.unionByName(eye)


def random_tensor_table(spark: SparkSession, root: str, seed=SEED, width: int = WIDTH) -> DataFrame:
    """Seeded uniform, normal and integer rows; each value is fixed by
    ``(seed, kind, id, position)``, so any partitioning gives the same table."""
    ids = read_table(spark, root, "housing_blocks").select(F.col("block_id").alias("id"))
    k = F.sequence(F.lit(0), F.lit(width - 1))
    rows = ids.select("id", F.explode(F.array(
        F.struct(F.lit("uniform").alias("kind"),
                 F.transform(k, lambda i: R.uniform(seed, "uniform", F.col("id"), i)).alias("values")),
        F.struct(F.lit("normal").alias("kind"),
                 F.transform(k, lambda i: R.normal(seed, "normal", F.col("id"), i)).alias("values")),
        F.struct(F.lit("integers").alias("kind"),
                 F.transform(k, lambda i: R.integers(seed, 0, 10, "integers", F.col("id"), i)
                             .cast("double")).alias("values")),
    )).alias("t"))
    return rows.select("t.kind", "id", "t.values")


def synthetic_regression_data(spark: SparkSession, root: str, seed=SEED, slope: float = -3.0,
                              offset: float = 2.0, noise: float = 0.2) -> DataFrame:
    """Two uniform features and ``y = slope * (x0 + x1) + offset + U[0, noise)``,
    each row computed from its own features."""
    ids = read_table(spark, root, "housing_blocks").select(F.col("block_id").alias("id"))
    x0 = R.uniform(seed, "x", F.col("id"), 0).cast("float")
    x1 = R.uniform(seed, "x", F.col("id"), 1).cast("float")
    df = ids.select("id", x0.alias("x0"), x1.alias("x1"),
                    (R.uniform(seed, "e", F.col("id")) * F.lit(noise)).alias("e"))
    y = F.lit(slope) * (F.col("x0").cast("double") + F.col("x1").cast("double")) + F.lit(offset) + F.col("e")
    return df.select("id", F.array("x0", "x1").alias("x"), y.cast("float").alias("y"))


# ---------------------------------------------------------------- gradient descent

def _moments(df: DataFrame, x_cols: list, y_col) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One aggregate pass: n, sums of x, x x^T, x y, y and y^2 for the
    design [1, x]; only these (k+1)^2 numbers reach the driver."""
    xs = [F.lit(1.0)] + x_cols
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"a_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y_col).alias(f"b_{i}") for i in range(k)]
    aggs += [F.sum(y_col * y_col).alias("yy")]
    row = df.agg(*aggs).collect()[0]
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"a_{i}_{j}"] or 0.0
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(k)])
    return a, b, float(row["yy"] or 0.0), a[0, 0]


def linear_descent_steps(a: np.ndarray, b: np.ndarray, yy: float, n: float, lr: float,
                         steps: int) -> list[tuple[float, np.ndarray]]:
    """Full-batch descent on mean squared error of ``p = theta . [1, x]``.  With
    the moments A = sum z z^T, c = sum z y the exact gradient is
    2 (A theta - c) / n and the loss (theta^T A theta - 2 theta^T c + sum y^2) / n."""
    theta = np.zeros(len(b))
    out = []
    for _ in range(steps):
        loss = (theta @ a @ theta - 2 * theta @ b + yy) / n
        grad = 2.0 * (a @ theta - b) / n
        theta = theta - lr * grad
        out.append((float(loss), theta.copy()))
    return out


def housing_linear_descent(spark: SparkSession, root: str, seed=SEED, lr: float = 0.05,
                           steps: int = 100) -> DataFrame:
    """Linear house-value model by full-batch gradient descent on the complete
    training rows; one row per step with the loss before and weights after."""
    f = housing_features(spark, root, seed).where(
        (F.col("split") == "train") & F.forall("features", lambda v: v.isNotNull()))
    a, b, yy, n = _moments(f, [F.col("features")[i] for i in range(WIDTH)], F.col("target"))
    rows = [(i + 1, loss, [float(v) for v in th[1:]], float(th[0]))
            for i, (loss, th) in enumerate(linear_descent_steps(a, b, yy, n, lr, steps))]
    return spark.createDataFrame(rows, "step int, loss double, w array<double>, b double")


def sine_cubic_fit(spark: SparkSession, root: str, lr: float = 0.002, steps: int = 2000) -> DataFrame:
    """Cubic fit to sin(x) at one evenly spaced point in [-pi, pi] per block."""
    ids = read_table(spark, root, "housing_blocks").select("block_id")
    ranked = value_rank(ids, "block_id", out="r", total="n")
    pts = ranked.select((F.lit(-math.pi) + F.lit(2 * math.pi) * F.col("r") / (F.col("n") - 1)).alias("x"))
    pts = pts.select("x", F.sin("x").alias("y"))
    x = F.col("x")
    a, b, yy, n = _moments(pts, [x, x * x, x * x * x], F.col("y"))
    rows = [(i + 1, loss, *[float(v) for v in th])
            for i, (loss, th) in enumerate(linear_descent_steps(a, b, yy, n, lr, steps))]
    return spark.createDataFrame(rows, "step int, loss double, a double, b double, c double, d double")


_ZP = ", ".join(f"(CAST({c} AS DOUBLE) - avg({c}) OVER ()) / stddev_pop({c}) OVER ()" for c in HOUSING_INPUTS)
_HOLDOUT = """CASE WHEN row_number() OVER (ORDER BY ('0x' || substr(md5('42:split:' || CAST(block_id AS VARCHAR)), 1, 8))::BIGINT, block_id) - 1
   < count(*) OVER () - CAST(ceil(count(*) OVER () / 5) AS BIGINT) THEN 'train' ELSE 'test' END"""

HOUSING_FEATURES_SQL = f"""
SELECT block_id, [{_ZP}] AS features, med_house_value AS target, {_HOLDOUT} AS split
FROM housing_blocks
"""

ACTIVATION_VALUES_SQL = """
SELECT block_id, x, tanh(x) AS tanh, 1 / (1 + exp(-x)) AS sigmoid, ln(1 + exp(x)) AS softplus,
  CASE WHEN x > 0 THEN x ELSE 0 END AS relu, CASE WHEN x > 6 THEN 6 WHEN x > 0 THEN x ELSE 0 END AS relu6,
  CASE WHEN x > 0 THEN x ELSE exp(x) - 1 END AS elu, CASE WHEN x >= 0 THEN x ELSE 0.1 * x END AS leaky_relu,
  CASE WHEN x >= 0 THEN x ELSE (11.0 / 48.0) * x END AS rrelu_eval
FROM (SELECT block_id, (med_inc - avg(med_inc) OVER ()) / stddev_pop(med_inc) OVER () AS x FROM housing_blocks)
"""

POLYNOMIAL_FEATURES_SQL = """
SELECT block_id, [med_inc, pow(med_inc, 2), pow(med_inc, 3)] AS powers, sin(med_inc) AS sin_x,
  exp(med_inc) AS exp_x, sqrt(med_inc) AS sqrt_x FROM housing_blocks
"""

GENERATED_TENSOR_TABLE_SQL = """
WITH r AS (SELECT block_id AS id, row_number() OVER (ORDER BY block_id) - 1 AS r FROM housing_blocks),
k AS (SELECT unnest(range(8)) AS k)
SELECT 'ones' AS kind, id, list_transform(range(8), lambda i: 1.0::DOUBLE) AS values FROM r
UNION ALL SELECT 'zeros', id, list_transform(range(8), lambda i: 0.0::DOUBLE) FROM r
UNION ALL SELECT 'arange', id, list_transform(range(8), lambda i: CAST(r * 8 + i AS DOUBLE)) FROM r
UNION ALL SELECT 'linspace', id, list_transform(range(8), lambda i: i / 7.0) FROM r
UNION ALL SELECT 'identity', k AS id, list_transform(range(8), lambda i: CASE WHEN i = k THEN 1.0 ELSE 0.0 END::DOUBLE) FROM k
"""

SYNTHETIC_REGRESSION_DATA_SQL = """
SELECT id, [x0, x1] AS x,
  CAST(-3.0 * (CAST(x0 AS DOUBLE) + CAST(x1 AS DOUBLE)) + 2.0 + e AS FLOAT) AS y
FROM (SELECT block_id AS id,
  CAST(('0x' || substr(md5('42:x:' || CAST(block_id AS VARCHAR) || ':0'), 1, 8))::BIGINT / 4294967296.0 AS FLOAT) AS x0,
  CAST(('0x' || substr(md5('42:x:' || CAST(block_id AS VARCHAR) || ':1'), 1, 8))::BIGINT / 4294967296.0 AS FLOAT) AS x1,
  ('0x' || substr(md5('42:e:' || CAST(block_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 0.2 AS e
  FROM housing_blocks)
"""


def _h(key: str) -> str:
    return f"('0x' || substr(md5({key}), 1, 8))::BIGINT"


_K = "'42:{kind}:' || CAST(block_id AS VARCHAR) || ':' || CAST(k AS VARCHAR)"

RANDOM_TENSOR_TABLE_SQL = f"""
SELECT 'uniform' AS kind, block_id AS id,
  list_transform(range(8), lambda k: {_h(_K.format(kind='uniform'))} / 4294967296.0) AS values FROM housing_blocks
UNION ALL
SELECT 'normal', block_id,
  list_transform(range(8), lambda k:
    sqrt(-2.0 * ln(({_h(_K.format(kind='normal') + " || ':u1'")} + 0.5) / 4294967296.0))
    * cos(2.0 * pi() * ({_h(_K.format(kind='normal') + " || ':u2'")} + 0.5) / 4294967296.0)) FROM housing_blocks
UNION ALL
SELECT 'integers', block_id,
  list_transform(range(8), lambda k: CAST(floor({_h(_K.format(kind='integers'))} / 4294967296.0 * 10) AS DOUBLE))
FROM housing_blocks
"""


SINE_CUBIC_FIT_SQL = """
WITH RECURSIVE r AS (SELECT row_number() OVER (ORDER BY block_id) - 1 AS r, count(*) OVER () AS n FROM housing_blocks),
d AS (SELECT -pi() + 2 * pi() * r / (n - 1) AS x, sin(-pi() + 2 * pi() * r / (n - 1)) AS y FROM r),
s(step, a, b, c, dd, loss) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT s.step + 1,
    s.a - 0.002 * avg(2 * (p - d.y)), s.b - 0.002 * avg(2 * (p - d.y) * d.x),
    s.c - 0.002 * avg(2 * (p - d.y) * d.x * d.x), s.dd - 0.002 * avg(2 * (p - d.y) * d.x * d.x * d.x),
    avg((p - d.y) * (p - d.y))
  FROM s, d, LATERAL (SELECT s.a + s.b * d.x + s.c * d.x * d.x + s.dd * d.x * d.x * d.x AS p)
  WHERE s.step < 2000 GROUP BY s.step, s.a, s.b, s.c, s.dd)
SELECT CAST(step AS INTEGER) AS step, loss, a, b, c, dd AS d FROM s WHERE step > 0
"""

_W = [f"w{i}" for i in range(8)]

HOUSING_LINEAR_DESCENT_SQL = f"""
WITH RECURSIVE f AS (SELECT * FROM ({HOUSING_FEATURES_SQL}) WHERE split = 'train'
                     AND list_count(features) = 8 AND NOT list_contains(list_transform(features, lambda v: v IS NULL), true)),
d AS (SELECT {", ".join(f"features[{i + 1}] AS x{i}" for i in range(8))}, target AS y FROM f),
s(step, {", ".join(_W)}, b, loss) AS (
  SELECT 0, {", ".join("0.0::DOUBLE" for _ in _W)}, 0.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT s.step + 1, {", ".join(f"s.w{i} - 0.05 * avg(2 * (p - d.y) * d.x{i})" for i in range(8))},
    s.b - 0.05 * avg(2 * (p - d.y)), avg((p - d.y) * (p - d.y))
  FROM s, d, LATERAL (SELECT {" + ".join(f"s.w{i} * d.x{i}" for i in range(8))} + s.b AS p)
  WHERE s.step < 100 GROUP BY s.step, {", ".join(f"s.w{i}" for i in range(8))}, s.b)
SELECT CAST(step AS INTEGER) AS step, loss, [{", ".join(_W)}] AS w, b FROM s WHERE step > 0
"""
