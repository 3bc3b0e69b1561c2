"""Operators on small hand-built frames, odd rows included (NULLs, ties, repeats)."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import merge, ranking, tabular
from tessera.operators.media import image_status
from tessera.plans import runs


def test_group_median_fill_rounds_half_even_and_keeps_empty_groups(spark):
    df = spark.createDataFrame(
        [(1, "Mr", 28.0), (2, "Mr", 29.0), (3, "Mr", None), (4, "Ms", None), (5, None, None),
         (6, "Mrs", 36.0), (7, "Mrs", 37.0), (8, "Mrs", None)],
        "id long, hon string, age double")
    got = {r["id"]: r["age"] for r in tabular.impute_group_median(df, ["hon"], "age").collect()}
    assert got[3] == 28.0 and got[8] == 36.0
    assert got[4] is None and got[5] is None


def test_group_mean_fill_keeps_mean_column(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (2, 1, None), (3, 2, None)], "id long, c int, fare double")
    got = {r["id"]: (r["fare"], r["fare_mean"]) for r in tabular.impute_group_mean(df, ["c"], "fare", "fare_mean").collect()}
    assert got[2] == (10.0, 10.0) and got[3] == (None, None)


def test_scaler_constant_and_single_row(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0), (3, 5.0, None)], "id long, a double, b double")
    stats = tabular.fit_scaler(df, ["a", "b"], ddof=1)
    out = {r["id"]: r["features"] for r in tabular.standardize_columns(df, stats, ["a", "b"]).collect()}
    assert out[1][0] is None and out[1][1] == -1 / math.sqrt(2) and out[3][1] is None
    one = spark.createDataFrame([(1, 2.0)], "id long, a double")
    res = tabular.standardize_columns(one, tabular.fit_scaler(one, ["a"]), ["a"]).first()["features"]
    assert res == [None]


def test_vocabularies_code_point_order_and_unseen(spark):
    df = spark.createDataFrame([("S",), ("C",), ("missing",), ("Q",), (None,)], "e string")
    vocab = tabular.fit_vocabularies(df, ["e"])
    assert vocab.first()[0] == ["C", "Q", "S", "missing"]
    other = spark.createDataFrame([("Q",), ("X",)], "e string")
    assert [r["e"] for r in tabular.encode_with_vocabularies(other, vocab, ["e"]).collect()] == [1, None]


def test_one_hot_out_of_range_is_all_zero(spark):
    df = spark.createDataFrame([(3,), (12,), (None,)], "q int")
    got = [r[0] for r in df.select(tabular.one_hot(F.col("q"), 10)).collect()]
    assert got[0] == [0, 0, 0, 1, 0, 0, 0, 0, 0, 0] and got[1] == [0] * 10 and got[2] == [0] * 10


def test_value_rank_with_repeated_values(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(30)], "id long, v long").repartition(7)
    ranks = sorted(r["rank"] for r in ranking.value_rank(df, "v", rows_per_bucket=4).collect())
    assert ranks == list(range(30))


def test_hash_rank_is_a_permutation_per_group(spark):
    df = spark.range(1000).withColumn("g", (F.col("id") % 3).cast("int")).repartition(5)
    out = ranking.hash_rank(df, "id", 9, by=["g"], total="n", n_buckets=16).collect()
    for g in range(3):
        rs = sorted(r["rank"] for r in out if r["g"] == g)
        assert rs == list(range(len(rs))) and all(r["n"] == len(rs) for r in out if r["g"] == g)


def test_latest_per_key_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 10, 5, 100), (1, 10, 5, 100), (1, 10, 7, 90), (2, 3, 1, 1), (2, 4, 1, 2)],
        "k long, t long, rid long, v long")
    got = {r["k"]: (r["t"], r["rid"], r["v"]) for r in merge.latest_per_key(df, ["k"], ["t", "rid"]).collect()}
    assert got == {1: (10, 7, 90), 2: (4, 1, 2)}


def test_epoch_metrics_nan_and_missing_counts(spark):
    rows = [("r", 1, "train", 0, 10, 0.5, 5, 1), ("r", 1, "train", 1, 4, float("nan"), 2, 2),
            ("r", 1, "train", 1, 4, float("nan"), 2, 2), ("r", 1, "validation", 0, 8, 0.25, None, 3),
            ("r", 1, "validation", 0, 8, 0.75, None, 2)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, phase string, batch_id int, n_rows int, "
                                     "loss double, n_correct int, logged_at long")
    df = df.withColumn("logged_at", F.timestamp_seconds("logged_at"))
    got = {r["phase"]: r for r in runs.epoch_metrics(df).collect()}
    assert math.isnan(got["train"]["loss"]) and got["train"]["batches"] == 2 and got["train"]["rows"] == 14
    assert abs(got["train"]["accuracy"] - 50.0) < 1e-12
    assert got["validation"]["loss"] == 0.25 and got["validation"]["accuracy"] is None


def test_image_status_reasons(spark):
    df = spark.createDataFrame([(1, 2, 2, 1, bytes(4)), (2, -1, -1, -1, b""), (3, 2, 2, 3, bytes(4))],
                               "image_id long, height int, width int, n_channels int, data binary")
    got = {r["image_id"]: (r["status"], r["reason"]) for r in image_status(df).collect()}
    assert got == {1: ("good", None), 2: ("bad", "undecodable"), 3: ("bad", "size_mismatch")}


def test_short_audio_gives_no_frames(spark):
    from tessera.plans.audio import spectrogram_rows
    df = spark.createDataFrame([(1, 0, 8000, [0.1] * 100), (2, 0, 8000, [float(v) for v in np.sin(np.arange(480) / 3.0)])],
                               "clip_id long, channel int, rate int, samples array<float>")
    frames = spectrogram_rows(df).collect()
    assert {r["clip_id"] for r in frames} == {2} and len(frames) == 2


def test_approximate_medians_stay_near_the_middle_rank(spark):
    from tessera.operators.tabular import approx_group_median
    rows = [("a", float(k * k % 9973)) for k in range(9001)] + [("b", float(k)) for k in range(11)] + [("b", None)]
    found = approx_group_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()
    for r in found:
        values = sorted(v for g, v in rows if g == r["g"] and v is not None)
        below, up_to = sum(v < r["m"] for v in values), sum(v <= r["m"] for v in values)
        middle = len(values) / 2
        assert below - 0.01 * len(values) - 1 <= middle <= up_to + 0.01 * len(values) + 1
