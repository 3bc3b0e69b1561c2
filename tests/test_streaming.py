"""Streams over a table split into several files, read one file per trigger."""

import os

from pyspark.sql import functions as F

from tessera.plans import bikes as B
from tessera.plans import runs as R
from tessera.streaming import jobs as S


def _split_table(spark, src_root, name, dst_root, parts, order_col):
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    # shuffle arrival order: later files carry earlier rows too
    df = df.withColumn("_p", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(
            f"{dst_root}/{name}.parquet/part={p}")
    # flatten into one folder of files
    folder = f"{dst_root}/{name}.parquet"
    for p in range(parts):
        sub = f"{folder}/part={p}"
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.rename(f"{sub}/{f}", f"{folder}/{p:03d}-{f}")
    return folder


def test_bike_stream_equals_batch(spark, sf_dir, tmp_path):
    root = str(tmp_path / "data")
    _split_table(spark, sf_dir, "bike_hours", root, 4, "reading_id")
    got = S.bike_reading_stream_upsert(spark, root, out_dir=str(tmp_path / "out"), max_files=1)
    raw = spark.read.parquet(f"{sf_dir}/bike_hours.parquet")
    assert sorted(got.collect()) == sorted(B.current_readings(raw, B.CURRENT_COLUMNS).collect())


def test_epoch_monitor_equals_replay(spark, sf_dir, tmp_path):
    root = str(tmp_path / "data")
    _split_table(spark, sf_dir, "epoch_log", root, 3, "logged_at")
    os.symlink(f"{sf_dir}/training_runs.parquet", f"{root}/training_runs.parquet")
    got = S.epoch_log_stream_monitor(spark, root, out_dir=str(tmp_path / "out"), max_files=1)
    want = R.early_stopping_replay(spark, sf_dir)
    assert sorted(got.collect()) == sorted(want.collect())


def test_batch_epochs_restart_without_double_counting(spark, sf_dir, tmp_path):
    root = str(tmp_path / "data")
    folder = _split_table(spark, sf_dir, "batch_log", root, 3, "logged_at")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    hold = str(tmp_path / "held")
    os.makedirs(hold)
    os.rename(f"{folder}/{files[-1]}", f"{hold}/{files[-1]}")
    out = str(tmp_path / "out")
    S.batch_log_stream_epochs(spark, root, out_dir=out, max_files=1)
    os.rename(f"{hold}/{files[-1]}", f"{folder}/{files[-1]}")
    got = S.batch_log_stream_epochs(spark, root, out_dir=out, max_files=1)
    want = R.epoch_metrics_from_batches(spark, sf_dir)

    def norm(rows):
        return sorted((r["run_id"], r["epoch"], r["phase"], r["batches"], r["rows"],
                       "nan" if r["loss"] != r["loss"] else round(r["loss"], 9),
                       None if r["accuracy"] is None else round(r["accuracy"], 9)) for r in rows)
    assert norm(got.collect()) == norm(want.collect())


def test_image_stream_scoring_once_per_image(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    got = S.image_stream_scoring(spark, sf_dir, out_dir=out)
    again = S.image_stream_scoring(spark, sf_dir, out_dir=out)
    ids = [r["image_id"] for r in again.collect()]
    assert len(ids) == len(set(ids)) == got.count()
    from tessera.plans.images import digit_images
    want = digit_images(spark.read.parquet(f"{sf_dir}/images.parquet")).count()
    assert len(ids) == want
