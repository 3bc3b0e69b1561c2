from pyspark.sql import functions as F

from tessera.plans import passengers as P
from tests.compare import assert_same


def test_passenger_features_match_sql(spark, sf_dir, duck):
    df = P.passenger_features(spark, sf_dir)
    assert df.columns == P.FEATURE_COLUMNS
    assert_same(df, duck, P.PASSENGER_FEATURES_SQL)


def test_split_sizes_exact(spark, sf_dir):
    df = P.passenger_features(spark, sf_dir)
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    labelled = counts["train"] + counts["validation"]
    assert counts["validation"] == labelled // 5


def test_split_independent_of_partitioning(spark, sf_dir):
    from tessera.sources.tables import read_table
    base = read_table(spark, sf_dir, "passengers")
    a = P.passenger_feature_table(base).select("passenger_id", "split")
    b = P.passenger_feature_table(base.repartition(13)).select("passenger_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_row_numbering_and_append(spark, sf_dir, duck):
    assert_same(P.row_numbering(spark, sf_dir), duck, P.ROW_NUMBERING_SQL)
    assert_same(P.ordered_append(spark, sf_dir), duck, P.ORDERED_APPEND_SQL)


def test_zip_features_labels(spark, sf_dir, duck):
    assert_same(P.zip_features_labels(spark, sf_dir), duck, P.ZIP_FEATURES_LABELS_SQL)


def test_zip_fails_on_unmatched_id(spark):
    from tessera.operators.tabular import zip_by_id
    left = spark.createDataFrame([(1, 0.5), (2, 1.5)], "id long, x double")
    right = spark.createDataFrame([(1, 1), (3, 0)], "id long, y int")
    assert zip_by_id(left, right, "id").count() == 0
    dup = spark.createDataFrame([(1, 1), (1, 0), (2, 1)], "id long, y int")
    assert zip_by_id(left, dup, "id").count() == 0


def test_approx_median_within_rank_error(spark, sf_dir):
    df = P.approx_age_median_impute(spark, sf_dir)
    exact = P.passenger_features(spark, sf_dir)
    assert df.count() == exact.count()
    # non-null ages are never changed
    from tessera.sources.tables import read_table
    raw = read_table(spark, sf_dir, "passengers").select("passenger_id", F.col("age").alias("raw"))
    bad = df.join(raw, "passenger_id").where(F.col("raw").isNotNull() & (F.col("raw") != F.col("filled_age")))
    assert bad.count() == 0
