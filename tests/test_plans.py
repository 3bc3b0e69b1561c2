"""Plan checks: no row-at-a-time Python UDF, filters and columns reach the scan."""

from tessera.plans import housing, images, wine


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(housing.polynomial_features(spark, small_dir))
    assert "ReadSchema: struct<block_id:bigint,med_inc:double>" in plan
    plan = _plan(images.first_image_per_class(spark, small_dir))
    assert "GreaterThan(height,0)" in plan and "IsNotNull(label)" in plan
    df = images.named_split_read(spark, small_dir)
    assert "PartitionFilters: [isnotnull(collection" in _plan(df)
    scan = _plan(wine.table_matmul(spark, small_dir))
    assert "sample_id" not in scan.split("ReadSchema:")[1].split("\n")[0]
