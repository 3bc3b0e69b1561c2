import math

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import housing as H
from tessera.plans import wine as W
from tests.compare import assert_same


def test_wine_features_match_sql(spark, sf_dir, duck):
    assert_same(W.wine_features(spark, sf_dir), duck, W.WINE_FEATURES_SQL)


def test_wine_split_sizes(spark):
    from tessera.operators.ranking import assign_split, fraction_counts
    df = spark.range(4898).withColumnRenamed("id", "sample_id")
    out = assign_split(df, "sample_id", W.SPLITS, fraction_counts(W.FRACTIONS), 7)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 3429, "validation": 980, "test": 489}
    small = assign_split(spark.range(30).withColumnRenamed("id", "sample_id"), "sample_id", W.SPLITS,
                         fraction_counts(W.FRACTIONS), 7)
    counts = {r["split"]: r["count"] for r in small.groupBy("split").count().collect()}
    assert counts == {"train": 21, "validation": 6, "test": 3}


def test_wine_scaler_and_casts_and_batches(spark, sf_dir, duck, tmp_path):
    assert_same(W.wine_scaler_fit_apply(spark, sf_dir, stats_path=str(tmp_path / "stats")), duck,
                W.WINE_SCALER_FIT_APPLY_SQL)
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 1
    assert_same(W.wine_integer_casts(spark, sf_dir), duck, W.WINE_INTEGER_CASTS_SQL)
    assert_same(W.wine_epoch_batches(spark, sf_dir), duck, W.WINE_EPOCH_BATCHES_SQL)


def test_epoch_batches_laws(spark):
    from tessera.operators.ranking import assign_batches
    df = spark.range(3429).withColumnRenamed("id", "sample_id")
    out = assign_batches(df, "sample_id", 32, 1, epoch=1, drop_last=True, pos_col="pos")
    assert out.count() == 107 * 32
    sizes = {r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert sizes == {32}


def test_table_matmul(spark, sf_dir, duck):
    assert_same(W.table_matmul(spark, sf_dir), duck, W.TABLE_MATMUL_SQL, digits=3)


def test_table_transpose_round_trip(spark, sf_dir):
    t = W.table_transpose(spark, sf_dir, block_size=256)
    rows = t.where(F.col("measurement") == "alcohol").orderBy("block").collect()
    values = [v for r in rows for v in r["values"]]
    src = [r["alcohol"] for r in spark.read.parquet(f"{sf_dir}/wine_samples.parquet")
           .orderBy("sample_id").select("alcohol").collect()]
    assert len(values) == len(src)
    assert all((a is None and b is None) or abs(a - b) < 1e-6 for a, b in zip(values, src))


def test_housing_features_match_sql(spark, sf_dir, duck):
    assert_same(H.housing_features(spark, sf_dir), duck, H.HOUSING_FEATURES_SQL)
    assert_same(H.activation_values(spark, sf_dir), duck, H.ACTIVATION_VALUES_SQL)
    assert_same(H.polynomial_features(spark, sf_dir), duck, H.POLYNOMIAL_FEATURES_SQL, digits=4)


def test_generated_and_synthetic(spark, sf_dir, duck):
    assert_same(H.generated_tensor_table(spark, sf_dir), duck, H.GENERATED_TENSOR_TABLE_SQL)
    assert_same(H.synthetic_regression_data(spark, sf_dir), duck, H.SYNTHETIC_REGRESSION_DATA_SQL, digits=5)


def test_random_tensor_laws(spark, sf_dir):
    df = H.random_tensor_table(spark, sf_dir)
    again = H.random_tensor_table(spark, sf_dir)
    assert sorted(df.collect()) == sorted(again.collect())
    pdf = {k: np.array([v for r in df.where(F.col("kind") == k).collect() for v in r["values"]])
           for k in ("uniform", "normal", "integers")}
    m = len(pdf["uniform"])
    assert abs(pdf["uniform"].mean() - 0.5) < 1.2 / math.sqrt(m)
    assert pdf["uniform"].min() >= 0 and pdf["uniform"].max() < 1
    assert abs(pdf["normal"].mean()) < 4 / math.sqrt(m)
    assert abs(pdf["normal"].std(ddof=1) - 1) < 3 / math.sqrt(m)
    for d in range(10):
        assert abs((pdf["integers"] == d).mean() - 0.1) < 1.2 / math.sqrt(m)
    other = H.random_tensor_table(spark, sf_dir, seed=7)
    assert sorted(other.collect()) != sorted(df.collect())


def test_descent_matches_numpy(spark, sf_dir):
    steps = H.housing_linear_descent(spark, sf_dir).orderBy("step").collect()
    assert len(steps) == 100 and steps[-1]["loss"] < steps[0]["loss"]
    f = H.housing_features(spark, sf_dir).where("split = 'train'").collect()
    x = np.array([r["features"] for r in f if all(v is not None for v in r["features"])])
    y = np.array([r["target"] for r in f if all(v is not None for v in r["features"])])
    w, b = np.zeros(8), 0.0
    for s in range(100):
        p = x @ w + b
        loss = np.mean((p - y) ** 2)
        g = 2 * (p - y) / len(y)
        w, b = w - 0.05 * (x.T @ g), b - 0.05 * g.sum()
        assert abs(steps[s]["loss"] - loss) < 1e-9 * max(1, loss)
    assert np.allclose(steps[-1]["w"], w) and abs(steps[-1]["b"] - b) < 1e-9


def test_sine_cubic_fit(spark, sf_dir):
    rows = H.sine_cubic_fit(spark, sf_dir).orderBy("step").collect()
    assert len(rows) == 2000 and rows[-1]["loss"] < rows[0]["loss"]
    n = spark.read.parquet(f"{sf_dir}/housing_blocks.parquet").count()
    x = np.linspace(-math.pi, math.pi, n)
    y = np.sin(x)
    c = np.zeros(4)
    for s in range(2000):
        p = c[0] + c[1] * x + c[2] * x ** 2 + c[3] * x ** 3
        if s in (0, 1999):
            assert abs(rows[s]["loss"] - np.mean((p - y) ** 2)) < 1e-9
        g = 2 * (p - y) / n
        c -= 0.002 * np.array([g.sum(), (g * x).sum(), (g * x ** 2).sum(), (g * x ** 3).sum()])
    assert np.allclose([rows[-1][k] for k in "abcd"], c, atol=1e-9)


def test_random_tensor_table_matches_sql(spark, sf_dir, duck):
    assert_same(H.random_tensor_table(spark, sf_dir), duck, H.RANDOM_TENSOR_TABLE_SQL, digits=9)
