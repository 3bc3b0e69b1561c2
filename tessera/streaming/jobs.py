"""Streaming jobs over the catalogue tables read as file streams.

Every sink is restartable without losing or repeating work:

* stateless scoring appends through the file sink, whose commit log gives
  exactly-once output per micro-batch;
* stateful views are kept by ``foreachBatch`` merges (the micro-batch is
  persisted while it is used several times) whose rule ("keep the latest
  per key") is idempotent, so a micro-batch replayed after a failure
  leaves the tables unchanged.  Derived state (epoch metrics, early-stopping
  state) is recomputed for the keys a batch touched from the merged base
  table, so late and out-of-order rows are applied in epoch order.

A job runs to completion with the ``availableNow`` trigger and returns its
sink table; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import bucket, merge_latest, read_merged
from tessera.plans import bikes as B
from tessera.plans import runs as R
from tessera.plans.images import digit_images, score_images
from tessera.functions.activations import argmax
from tessera.session import fresh_dir
from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.sources.weights import load_latest_model

# Buckets of new merged stream tables: a micro-batch rewrites only the buckets
# it touches, so a table that will be large should begin with more.
N_BUCKETS = 16


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A catalogue table as a file stream with its declared schema; a folder
    of Parquet files streams file by file, a single file as one batch."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(query, once: bool = True):
    q = query.trigger(availableNow=True).start() if once else query.start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------------ bike readings

def bike_reading_stream_upsert(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "bike-stream")
    table = f"{out_dir}/current"
    stream = read_stream(spark, root, "bike_hours", max_files)
    writer = (stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(lambda batch, _id: B.upsert_readings(spark, table, batch)))
    _run(writer)
    return read_merged(spark, table, B.CURRENT_COLUMNS, B.CURRENT_SCHEMA, "month")


# ------------------------------------------------------------------ epoch log monitor

STATE_COLUMNS = ["run_id", "validations", "best_loss", "best_epoch", "saves", "stop_epoch", "counter"]
STATE_SCHEMA = ("run_id string, validations bigint, best_loss double, best_epoch int, saves int, "
                "stop_epoch int, counter int, _version bigint, _bucket string")


def epoch_log_stream_monitor(spark: SparkSession, root: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "epoch-monitor")
    metrics, state = f"{out_dir}/metrics", f"{out_dir}/state"
    runs = read_table(spark, root, "training_runs")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        R.append_run_metrics(spark, batch, runs, metrics)
        touched = batch.select("run_id").distinct()
        m = R.read_run_metrics(spark, metrics).join(touched, "run_id", "left_semi")
        fresh = (R.early_stopping_state(m, runs)
                 .withColumn("_version", F.lit(batch_id).cast("bigint"))
                 .withColumn("_bucket", bucket(spark, state, ["run_id"], N_BUCKETS)))
        merge_latest(spark, state, fresh, ["run_id", "_bucket"], ["_version"], "_bucket", schema=STATE_SCHEMA)
        batch.unpersist()

    stream = read_stream(spark, root, "epoch_log", max_files)
    _run(stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(on_batch))
    return read_merged(spark, state, STATE_COLUMNS, STATE_SCHEMA, "_bucket")


# ------------------------------------------------------------------ batch log roll-up

BATCH_SCHEMA = ("run_id string, epoch int, phase string, batch_id int, n_rows int, loss double, "
                "n_correct int, logged_at timestamp, _bucket string")
EPOCH_COLUMNS = ["run_id", "epoch", "phase", "batches", "rows", "loss", "accuracy"]
EPOCH_SCHEMA = ("run_id string, epoch int, phase string, batches bigint, rows bigint, loss double, "
                "accuracy double, _version bigint, _bucket string")


def batch_log_stream_epochs(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per-epoch metrics kept current from the batch log stream.  Batches are
    merged into a base table (latest logged_at per batch); the epochs a
    micro-batch touched are recomputed from it and merged into the result.
    Both tables are bucketed by (run, epoch), so the hot run's epochs spread
    over all buckets and a micro-batch rewrites only the buckets it touched."""
    out_dir = out_dir or fresh_dir(spark, "batch-epochs")
    base, result = f"{out_dir}/batches", f"{out_dir}/epochs"
    keys = ["run_id", "epoch", "phase"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_bucket", bucket(spark, base, ["run_id", "epoch"], N_BUCKETS)).persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        merged = merge_latest(spark, base, rows, ["run_id", "epoch", "phase", "batch_id", "_bucket"],
                              ["logged_at"], "_bucket", schema=BATCH_SCHEMA)
        touched = rows.select(*keys, "_bucket").distinct()
        kept = merged.join(touched, [*keys, "_bucket"], "left_semi")
        fresh = (R.epoch_metrics(kept.drop("_bucket"))
                 .withColumn("_version", F.lit(batch_id).cast("bigint"))
                 .withColumn("_bucket", bucket(spark, result, ["run_id", "epoch"], N_BUCKETS)))
        merge_latest(spark, result, fresh, [*keys, "_bucket"], ["_version"], "_bucket", schema=EPOCH_SCHEMA)
        rows.unpersist()

    stream = read_stream(spark, root, "batch_log", max_files)
    _run(stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(on_batch))
    return read_merged(spark, result, EPOCH_COLUMNS, EPOCH_SCHEMA, "_bucket")


# ------------------------------------------------------------------ image scoring

def image_stream_scoring(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Score good digit images as they arrive with the dense digit model that
    is current at start; predictions append to a Parquet sink exactly once."""
    out_dir = out_dir or fresh_dir(spark, "image-stream")
    layers = load_latest_model(spark, root, "digits_fcn")
    stream = digit_images(read_stream(spark, root, "images", max_files))
    scored = score_images(spark, stream, layers, ["image_id", "label"])
    preds = scored.select("image_id", "label", argmax(F.col("scores")).alias("predicted"))
    _run(preds.writeStream.format("parquet").option("path", f"{out_dir}/predictions")
         .option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append"))
    return spark.read.schema("image_id bigint, label bigint, predicted int").parquet(f"{out_dir}/predictions")


def _image_stream_sql() -> str:
    from tessera.plans.dense_sql import argmax_sql, dense_scores_sql
    from tessera.plans.images import _BYTE, _GOOD
    inputs = (f"SELECT image_id AS id, i, ({_BYTE.format(k='i')} / 255.0 - 0.1307) / 0.3081 AS v "
              f"FROM (SELECT *, unnest(range(784)) AS i FROM images WHERE collection = 'digits' AND {_GOOD})")
    scores = dense_scores_sql("digits_fcn", 3, inputs)
    return (f"SELECT i.image_id, i.label, p.predicted FROM ({argmax_sql(scores)}) p "
            f"JOIN images i ON i.image_id = p.id")


IMAGE_STREAM_SCORING_SQL = _image_stream_sql()
