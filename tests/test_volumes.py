"""Clip tensors, resampled volumes and augmented images: SQL, hand-made rows and laws."""

from __future__ import annotations

import numpy as np
import pytest
from compare import assert_same

from tessera.plans import augmentation, volumes


def test_clips_equal_sql(spark, sf_dir, duck):
    assert_same(volumes.video_frame_stacking(spark, sf_dir), duck, volumes.VIDEO_FRAME_STACKING_SQL)


def test_volumes_equal_sql(spark, sf_dir, duck):
    assert_same(volumes.scan_resample(spark, sf_dir), duck, volumes.SCAN_RESAMPLE_SQL)
    assert_same(volumes.scan_projections(spark, sf_dir), duck, volumes.SCAN_PROJECTIONS_SQL)


def test_augmentation_equals_sql(spark, sf_dir, duck):
    assert_same(augmentation.image_augmentation(spark, sf_dir), duck, augmentation.IMAGE_AUGMENTATION_SQL)


def test_frames_in_any_order_with_repeats_gaps_and_conflicts(spark):
    """Made-up frames: clip 1 is whole but for two, clip 2 has two sizes, clip 3 no good frame."""
    def frame(clip, t, height=2, width=3, data=None):
        return clip, t, height, width, bytes(range(10 * t, 10 * t + 18)) if data is None else data

    rows = [frame(1, 5), frame(1, 2), frame(1, 2), frame(1, 4, -1, -1, b""), frame(1, 7, data=b"short"), frame(2, 0), frame(2, 1, 3, 2), frame(3, 4, data=b"")]
    found = {r["clip_id"]: r for r in volumes.stack_frames(spark.createDataFrame(rows[::-1], "clip_id long, t int, height int, width int, data binary")).collect()}
    clip = found[1]
    assert (clip["t_min"], clip["t_max"], clip["frames"], clip["missing"], clip["shape"]) == (2, 7, 2, [3, 4, 6, 7], [3, 2, 3, 2])
    values = np.array(clip["values"]).reshape(clip["shape"])
    assert all(values[c, k, x, y] == 10 * t + (y * 3 + x) * 3 + c for k, t in enumerate((2, 5)) for c in range(3) for x in range(3) for y in range(2))
    assert (found[2]["frames"], found[2]["missing"], found[2]["shape"], found[2]["values"]) == (2, [], None, None)
    assert (found[3]["frames"], found[3]["missing"], found[3]["values"]) == (0, [4], None)


def test_resampling_bridges_gaps_and_keeps_present_slices(spark):
    """Made-up volumes: 1 has a gap, 2 a single slice, 3 the wanted depth, 4 slices of two sizes."""
    rows = [(1, 0, 1, 2, [0, 10]), (1, 4, 1, 2, [8, -10]), (1, 4, 1, 2, [8, -10]), (1, 1, 1, 2, [2, 10]), (2, 9, 1, 2, [5, 6]),
            *((3, z, 1, 1, [z * z]) for z in range(3, 8)), (4, 0, 1, 2, [1, 2]), (4, 1, 2, 1, [1, 2])]
    df = spark.createDataFrame(rows, "volume_id long, z int, n_rows int, n_cols int, hu array<short>")
    found = {r["volume_id"]: r["values"] for r in volumes.resample_slices(df, 5).collect()}
    np.testing.assert_allclose(found[1], [0, 10, 2, 10, 4, 10 - 20 / 3, 6, 10 - 40 / 3, 8, -10])
    assert found[2] == [5, 6] * 5 and found[3] == [9, 16, 25, 36, 49] and found[4] is None
    with pytest.raises(ValueError):
        volumes.resample_slices(df, 1)


def test_augmentation_draws_evenly_and_alike_in_any_partitioning(spark, sf_dir):
    images = spark.read.parquet(f"{sf_dir}/images.parquet").where("collection = 'colour'")
    first, again = (sorted(augmentation.augmented(images.repartition(n), 40).drop("values").collect()) for n in (1, 7))
    assert first == again
    top = np.bincount([r["top"] for r in first], minlength=9) / len(first)
    assert np.abs(top - 1 / 9).max() < 0.04 and abs(np.mean([r["flipped"] for r in first]) - 0.5) < 0.05
    x = np.random.default_rng(0).random((2, 3, 5, 6))
    same = augmentation.crop_and_flip(x, np.array([4, 4]), np.array([4, 4]), np.array([False, True]))
    np.testing.assert_array_equal(same, [x[0], x[1, :, :, ::-1]])
