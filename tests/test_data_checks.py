"""Repeated images, drifting features and clip tensors: SQL and hand-made rows."""

from __future__ import annotations

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from tessera.plans import audio, drift, leakage


def test_repeated_images_equal_sql(spark, sf_dir, duck):
    assert_same(leakage.image_split_leakage(spark, sf_dir), duck, leakage.IMAGE_SPLIT_LEAKAGE_SQL)


def test_drift_equals_sql(spark, sf_dir, duck):
    assert_same(drift.passenger_feature_drift(spark, sf_dir), duck, drift.PASSENGER_FEATURE_DRIFT_SQL)


def test_clip_tensors_equal_sql(spark, sf_dir, duck):
    assert_same(audio.audio_clip_tensors(spark, sf_dir), duck, audio.AUDIO_CLIP_TENSORS_SQL)


def test_copies_without_alpha_and_in_other_shapes(spark):
    """Made-up images: 2 is 1 with alpha, 3 has the bytes of 1 in another shape, 4 and 5 are in another collection."""
    pixels = bytes(range(6))
    rows = [(1, "a", "train", 1, 1, 2, 3, pixels), (2, "a", "test", None, 1, 2, 4, b"\0\1\2\xff\3\4\5\7"), (3, "a", "train", 1, 2, 1, 3, pixels),
            (4, "b", "train", 1, 1, 2, 3, pixels), (5, "b", "train", 2, 1, 2, 3, pixels), (6, "b", "train", 2, 1, 2, 3, b"")]
    images = spark.createDataFrame(rows, "image_id long, collection string, split string, label long, height int, width int, n_channels int, data binary")
    assert sorted(map(tuple, leakage.repeated_images(images).collect())) == [
        (1, 1, 2, True, False), (2, 1, 2, True, False), (4, 4, 2, False, True), (5, 4, 2, False, True)]


def test_distance_of_cumulative_shares(spark):
    rows = spark.createDataFrame([(1, None, True), (2, None, True), (2, 5, False), (3, None, False)], "x int, y int, known boolean")
    found = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(rows.withColumn("z", F.lit(None)), ["x", "y", "z"], F.col("known")).collect()}
    assert found == {"x": (2, 2, 1.5, 2.5, 0.5), "y": (0, 1, None, 5.0, None), "z": (0, 0, None, None, None)}


def test_clips_of_uneven_or_short_channels_get_no_tensor(spark):
    wave = [float(k % 7) for k in range(600)]
    rows = [(1, 1, 100, wave), (1, 0, 100, wave[::-1]), (1, 0, 100, wave[::-1]), (2, 0, 100, wave), (2, 1, 100, wave[:300]), (3, 0, 100, wave[:9])]
    clips = spark.createDataFrame(rows, "clip_id long, channel int, rate int, samples array<float>")
    found = {r["clip_id"]: r for r in audio.clip_tensors(clips).collect()}
    frames = {(r["channel"], r["frame"]): r["psd"] for r in audio.spectrogram_rows(clips.where("clip_id = 1").distinct()).collect()}
    assert found[1]["channels"] == [0, 1] and found[1]["shape"] == [2, 129, 2]
    assert found[1]["values"] == pytest.approx([frames[c, t][k] for c in range(2) for k in range(129) for t in range(2)])
    assert [(found[k]["shape"], found[k]["values"]) for k in (2, 3)] == [(None, None)] * 2
