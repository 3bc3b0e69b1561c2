from pyspark.sql import functions as F

from tessera.plans import runs as R
from tests.compare import assert_same


def test_run_queries_match_sql(spark, sf_dir, duck):
    assert_same(R.run_metrics_log(spark, sf_dir), duck, R.RUN_METRICS_LOG_SQL)
    assert_same(R.epoch_metrics_from_batches(spark, sf_dir), duck, R.EPOCH_METRICS_FROM_BATCHES_SQL)
    assert_same(R.run_summary(spark, sf_dir), duck, R.RUN_SUMMARY_SQL)
    assert_same(R.run_comparison_report(spark, sf_dir), duck, R.RUN_COMPARISON_REPORT_SQL)
    assert_same(R.early_stopping_replay(spark, sf_dir), duck, R.EARLY_STOPPING_REPLAY_SQL)


def test_early_stopping_golden_case(spark):
    metrics = spark.createDataFrame(
        [("r", i + 1, v) for i, v in enumerate([1.0, 0.99994, 0.99988, 1.1, 1.2, 0.5])],
        "run_id string, epoch int, validation_loss double")
    runs = spark.createDataFrame([("r", 2, 1e-4)], "run_id string, patience int, early_stop_delta double")
    r = R.early_stopping_state(metrics, runs).first()
    assert (r["validations"], r["best_loss"], r["best_epoch"], r["saves"], r["stop_epoch"], r["counter"]) == \
        (5, 0.99988, 3, 1, 5, 2)


def test_nan_never_improves(spark):
    metrics = spark.createDataFrame([("r", 1, 1.0), ("r", 2, float("nan")), ("r", 3, 0.5)],
                                    "run_id string, epoch int, validation_loss double")
    runs = spark.createDataFrame([], "run_id string, patience int, early_stop_delta double")
    r = R.early_stopping_state(metrics, runs).first()
    assert r["saves"] == 1 and r["best_loss"] == 0.5 and r["stop_epoch"] is None


def test_elapsed_text(spark):
    df = spark.createDataFrame([(90061.5,), (59.9,)], "s double")
    assert [r[0] for r in df.select(R.elapsed_text(F.col("s"))).collect()] == ["01:01:01", "00:00:59"]


def test_metrics_append_is_idempotent(spark, sf_dir, tmp_path):
    path = str(tmp_path / "metrics")
    once = R.run_metrics_log(spark, sf_dir, path=path)
    n1 = once.count()
    twice = R.run_metrics_log(spark, sf_dir, path=path)
    assert twice.count() == n1 == R.run_metrics_table(spark, sf_dir).count()


def test_speed_profile_and_survival_rates_match_sql(spark, sf_dir, duck):
    from tessera.plans import passengers as P
    assert_same(R.epoch_speed_profile(spark, sf_dir), duck, R.EPOCH_SPEED_PROFILE_SQL)
    assert_same(P.survival_rates(spark, sf_dir), duck, P.SURVIVAL_RATES_SQL)
