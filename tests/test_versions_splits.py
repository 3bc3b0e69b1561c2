"""Comparison of model versions, scaling by training rows, and splits by cut-off."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from tessera.operators.ranking import assign_split, fraction_counts, holdout_counts
from tessera.plans import housing, images, passengers, scoring, versions, wine
from tessera.sources.tables import read_table


def test_current_versions_get_the_values_of_their_own_queries(spark, sf_dir):
    found = {(r["model_key"], r["run_id"]): r for r in versions.model_version_comparison(spark, sf_dir).collect()}
    weights = read_table(spark, sf_dir, "model_weights").where(F.col("model_key").isin(*versions.MODELS))
    assert found.keys() == {tuple(r) for r in weights.select("model_key", "run_id").distinct().collect()}
    current = {key: r for (key, _), r in found.items() if r["current"]}
    assert len(current) == len(versions.MODELS) == sum(r["current"] for r in found.values())
    digits = images.image_classifier_test(spark, sf_dir).first()
    assert (current["digits_fcn"]["rows"], current["digits_fcn"]["value"]) == (digits["rows"], pytest.approx(digits["accuracy"]))
    quality = scoring.wine_quality_scoring(spark, sf_dir).where("predicted is not null").agg(F.count("*"), F.avg(F.expr("100D * int(correct)"))).first()
    assert (current["wine_mlp"]["rows"], current["wine_mlp"]["value"]) == (quality[0], pytest.approx(quality[1]))
    value = scoring.housing_value_scoring(spark, sf_dir).agg(F.count("squared_error"), F.avg("squared_error")).first()
    assert (current["housing_mlp"]["rows"], current["housing_mlp"]["value"]) == (value[0], pytest.approx(value[1]))
    for key in versions.MODELS:
        values = {run: r["value"] for (k, run), r in found.items() if k == key}
        best = (min if key == "housing_mlp" else max)(values.values())
        assert {run for run, v in values.items() if v == best} == {run for (k, run), r in found.items() if k == key and r["best"]}


def test_all_versions_share_one_pass_over_their_rows(spark, sf_dir):
    plan = versions.model_version_comparison(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 4  # images, passengers, wine and housing


def test_passenger_scaling_equals_sql(spark, sf_dir, duck):
    assert_same(passengers.passenger_scaler_fit_apply(spark, sf_dir), duck, passengers.PASSENGER_SCALER_FIT_APPLY_SQL)


@pytest.mark.parametrize("n", [0, 1, 2, 9, 1000])
def test_splits_have_exact_sizes_at_any_count(spark, n):
    rows = spark.range(n).select("id", (F.col("id") % 2).alias("half"), F.lit("payload").alias("payload"))
    counts = fraction_counts([0.7, 0.2, 0.1])
    found = assign_split(rows, "id", ["a", "b", "c"], counts, 1, n_buckets=16).collect()
    assert len(found) == n
    expected = [n * 7 // 10, n * 2 // 10, n // 10]
    for k in range(n - sum(expected)):
        expected[k] += 1
    assert [Counter(r["split"] for r in found)[name] for name in "abc"] == expected
    halves = Counter((r["half"], r["split"]) for r in assign_split(rows, "id", ["a", "b"], holdout_counts(0.2), 1, by=["half"]).collect())
    for half in (0, 1):
        size = (n + 1 - half) // 2
        assert (halves[half, "a"], halves[half, "b"]) == (size - -(-size // 5), -(-size // 5))


def test_splits_shuffle_no_payload(spark, sf_dir):
    split = wine.with_splits(read_table(spark, sf_dir, "wine_samples"))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    exchanged = split._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    for node in exchanged.split("\n\n"):
        if "Exchange\n" in node and "BroadcastExchange" not in node:
            assert "alcohol" not in node
