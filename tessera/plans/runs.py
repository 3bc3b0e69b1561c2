"""Training-run log jobs: the clean metrics table, per-epoch roll-ups of the
batch log, early-stopping replay, speed summaries and the run comparison.

The batch log is the largest table and one run holds about a tenth of it;
every group here is keyed by ``(run, epoch, ...)``, so the hot run spreads over
thousands of groups.  Only the early-stopping fold collects one run's
validations (at most epochs / validation interval rows) into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.merge import bucket, latest_per_key, merge_latest, read_merged
from tessera.sources.tables import SCHEMAS, read_table

DEFAULT_PATIENCE = 10
DEFAULT_DELTA = 1e-4
METRIC_BUCKETS = 16
METRIC_COLUMNS = ["run_id", "epoch", "project", "train_loss", "train_accuracy", "validation_loss",
                  "validation_accuracy", "epochs_per_second", "elapsed_seconds", "logged_at"]


def clean_epoch_log(log: DataFrame) -> DataFrame:
    """One row per (run, epoch): the latest logged_at wins (exact repeats collapse)."""
    return latest_per_key(log, ["run_id", "epoch"], ["logged_at"])


def attach_project(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    return metrics.join(runs.select("run_id", "project"), "run_id", "left").select(*METRIC_COLUMNS)


def run_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    log = clean_epoch_log(read_table(spark, root, "epoch_log"))
    return attach_project(log, read_table(spark, root, "training_runs"))


def append_run_metrics(spark: SparkSession, rows: DataFrame, runs: DataFrame, path: str) -> None:
    """Append validation rows to the metrics table at ``path`` (in buckets of
    runs); appending the same rows again changes nothing."""
    rows = attach_project(rows, runs).withColumn("_bucket", bucket(spark, path, ["run_id"], METRIC_BUCKETS))
    merge_latest(spark, path, rows, ["run_id", "epoch", "_bucket"], ["logged_at"], "_bucket", schema=METRICS_SCHEMA)


METRICS_SCHEMA = ("run_id string, epoch int, project string, train_loss double, train_accuracy double, "
                  "validation_loss double, validation_accuracy double, epochs_per_second double, "
                  "elapsed_seconds double, logged_at timestamp, _bucket string")


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_merged(spark, path, METRIC_COLUMNS, METRICS_SCHEMA, "_bucket")


def run_metrics_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the epoch log to the metrics table at ``path`` (a fresh folder by
    default) and return the table."""
    if path is None:
        from tessera.session import fresh_dir
        path = fresh_dir(spark, "run-metrics")
    append_run_metrics(spark, read_table(spark, root, "epoch_log"), read_table(spark, root, "training_runs"), path)
    return read_run_metrics(spark, path)


def epoch_metrics(batches: DataFrame) -> DataFrame:
    """Per (run, epoch, phase): batch count, rows, the mean of batch-mean losses
    (NaN if any is NaN) and 100 x correct / rows over batches with counts."""
    kept = latest_per_key(batches, ["run_id", "epoch", "phase", "batch_id"], ["logged_at"])
    counted = F.col("n_correct").isNotNull()
    return kept.groupBy("run_id", "epoch", "phase").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n_rows").cast("bigint").alias("rows"),
        F.avg("loss").alias("loss"),
        F.sum("n_correct").alias("_c"),
        F.sum(F.when(counted, F.col("n_rows"))).alias("_r"),
    ).select("run_id", "epoch", "phase", "batches", "rows", "loss",
             F.when(F.col("_r") > 0, F.lit(100.0) * F.col("_c") / F.col("_r")).alias("accuracy"))


def epoch_metrics_from_batches(spark: SparkSession, root: str) -> DataFrame:
    return epoch_metrics(read_table(spark, root, "batch_log"))


def _improves(loss: Column, best: Column, delta: Column) -> Column:
    """IEEE comparison: NaN on either side never improves."""
    return (~F.isnan(loss)) & (~F.isnan(best)) & (loss < best - delta)


def early_stopping_state(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay the patience rule per run over its validation losses in epoch
    order: the first loss sets best; a loss below best - delta saves and
    resets the counter; anything else adds one; the run stops when the counter
    reaches patience and later rows are ignored."""
    cfg = runs.select("run_id", "patience", "early_stop_delta")
    per_run = (metrics.groupBy("run_id")
               .agg(F.array_sort(F.collect_list(F.struct("epoch", F.col("validation_loss").alias("loss"))))
                    .alias("v"))
               .join(cfg, "run_id", "left")
               .withColumn("patience", F.coalesce("patience", F.lit(DEFAULT_PATIENCE)))
               .withColumn("delta", F.coalesce("early_stop_delta", F.lit(DEFAULT_DELTA))))
    first = F.col("v")[0]
    init = F.struct(
        F.lit(1).cast("bigint").alias("validations"), first["loss"].alias("best"),
        first["epoch"].alias("best_epoch"), F.lit(0).alias("saves"),
        F.when(F.col("patience") <= 0, first["epoch"]).cast("int").alias("stop_epoch"),
        F.lit(0).alias("counter"))

    def step(acc, e):
        stopped = acc["stop_epoch"].isNotNull()
        better = _improves(e["loss"], acc["best"], F.col("delta"))
        counter = F.when(better, F.lit(0)).otherwise(acc["counter"] + 1)
        return F.when(stopped, acc).otherwise(F.struct(
            (acc["validations"] + 1).alias("validations"),
            F.when(better, e["loss"]).otherwise(acc["best"]).alias("best"),
            F.when(better, e["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            (acc["saves"] + F.when(better, 1).otherwise(0)).alias("saves"),
            F.when(counter >= F.col("patience"), e["epoch"]).cast("int").alias("stop_epoch"),
            counter.alias("counter")))

    folded = per_run.select("run_id", F.aggregate(F.slice("v", 2, 1 << 30), init, step).alias("s"))
    return folded.select("run_id", "s.validations", F.col("s.best").alias("best_loss"), "s.best_epoch",
                         "s.saves", "s.stop_epoch", "s.counter")


def early_stopping_replay(spark: SparkSession, root: str) -> DataFrame:
    return early_stopping_state(run_metrics_table(spark, root), read_table(spark, root, "training_runs"))


def elapsed_text(seconds: Column) -> Column:
    """HH:MM:SS of a duration with whole days dropped, each part floored."""
    s = F.floor(seconds).cast("bigint") % 86400
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"),
                           (s % 60).cast("int"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    m = run_metrics_table(spark, root)
    last = m.groupBy("run_id").agg(F.max(F.struct("epoch", "elapsed_seconds")).alias("l"))
    return last.select(
        "run_id", F.col("l.epoch").alias("last_epoch"), F.col("l.elapsed_seconds").alias("elapsed_seconds"),
        elapsed_text(F.col("l.elapsed_seconds")).alias("elapsed_text"),
        F.when(F.col("l.elapsed_seconds") != 0, F.col("l.epoch") / F.col("l.elapsed_seconds"))
        .alias("epochs_per_second"))


def run_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "training_runs")
    m = run_metrics_table(spark, root)
    loss, acc = F.col("validation_loss"), F.col("validation_accuracy")
    stats = m.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("validations"),
        F.min(F.when(~F.isnan(loss), loss)).alias("best_validation_loss"),
        F.max(F.when(~F.isnan(acc), acc)).alias("best_validation_accuracy"),
        F.max("epoch").alias("last_epoch"))
    out = runs.join(stats, "run_id", "left")
    return out.select("run_id", "project", "optimizer", "learning_rate", "batch_size", "weight_decay",
                      "dropout", "norm", F.coalesce("validations", F.lit(0)).cast("bigint").alias("validations"),
                      "best_validation_loss", "best_validation_accuracy", "last_epoch")


_CLEAN_LOG = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC,
   train_loss DESC, train_accuracy DESC, validation_loss DESC, validation_accuracy DESC, epochs_per_second DESC,
   elapsed_seconds DESC) AS _k FROM epoch_log) WHERE _k = 1)"""

RUN_METRICS_LOG_SQL = f"""
SELECT l.run_id, l.epoch, r.project, l.train_loss, l.train_accuracy, l.validation_loss, l.validation_accuracy,
  l.epochs_per_second, l.elapsed_seconds, l.logged_at
FROM {_CLEAN_LOG} l LEFT JOIN training_runs r USING (run_id)
"""

EPOCH_METRICS_FROM_BATCHES_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, phase, batch_id
             ORDER BY logged_at DESC, n_rows DESC, loss DESC, n_correct DESC) AS _k FROM batch_log) WHERE _k = 1)
SELECT run_id, epoch, phase, count(*) AS batches, CAST(sum(n_rows) AS BIGINT) AS rows,
  CASE WHEN bool_or(isnan(loss)) THEN 'NaN'::DOUBLE ELSE avg(loss) END AS loss,
  CASE WHEN sum(n_rows) FILTER (WHERE n_correct IS NOT NULL) > 0
       THEN 100.0 * sum(n_correct) / sum(n_rows) FILTER (WHERE n_correct IS NOT NULL) END AS accuracy
FROM k GROUP BY run_id, epoch, phase
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, epoch AS last_epoch, elapsed_seconds,
  lpad(CAST((CAST(floor(elapsed_seconds) AS BIGINT) % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(((CAST(floor(elapsed_seconds) AS BIGINT) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((CAST(floor(elapsed_seconds) AS BIGINT) % 86400) % 60 AS VARCHAR), 2, '0') AS elapsed_text,
  CASE WHEN elapsed_seconds <> 0 THEN epoch / elapsed_seconds END AS epochs_per_second
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS _r FROM {_CLEAN_LOG}) WHERE _r = 1
"""

RUN_COMPARISON_REPORT_SQL = f"""
SELECT r.run_id, r.project, r.optimizer, r.learning_rate, r.batch_size, r.weight_decay, r.dropout, r.norm,
  count(l.epoch) AS validations,
  min(l.validation_loss) FILTER (WHERE NOT isnan(l.validation_loss)) AS best_validation_loss,
  max(l.validation_accuracy) FILTER (WHERE NOT isnan(l.validation_accuracy)) AS best_validation_accuracy,
  max(l.epoch) AS last_epoch
FROM training_runs r LEFT JOIN {_CLEAN_LOG} l USING (run_id)
GROUP BY ALL
"""

_B = "(NOT isnan(v.loss) AND NOT isnan(s.best) AND v.loss < s.best - p.delta)"

EARLY_STOPPING_REPLAY_SQL = f"""
WITH RECURSIVE v AS (
  SELECT run_id, epoch, validation_loss AS loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
  FROM {_CLEAN_LOG}),
p AS (SELECT r.run_id, coalesce(t.patience, 10) AS patience, coalesce(t.early_stop_delta, 1e-4) AS delta
      FROM (SELECT DISTINCT run_id FROM v) r LEFT JOIN training_runs t USING (run_id)),
s AS (
  SELECT v.run_id, v.k, CAST(1 AS BIGINT) AS validations, v.loss AS best, v.epoch AS best_epoch, 0 AS saves,
         CASE WHEN p.patience <= 0 THEN v.epoch END AS stop_epoch, 0 AS counter
  FROM v JOIN p USING (run_id) WHERE v.k = 1
  UNION ALL
  SELECT s.run_id, s.k + 1, s.validations + 1,
    CASE WHEN {_B} THEN v.loss ELSE s.best END,
    CASE WHEN {_B} THEN v.epoch ELSE s.best_epoch END,
    s.saves + CASE WHEN {_B} THEN 1 ELSE 0 END,
    CASE WHEN (CASE WHEN {_B} THEN 0 ELSE s.counter + 1 END) >= p.patience THEN v.epoch END,
    CASE WHEN {_B} THEN 0 ELSE s.counter + 1 END
  FROM s JOIN v ON v.run_id = s.run_id AND v.k = s.k + 1 JOIN p ON p.run_id = s.run_id
  WHERE s.stop_epoch IS NULL)
SELECT run_id, validations, best AS best_loss, best_epoch, saves, stop_epoch, counter
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY k DESC) AS _r FROM s) WHERE _r = 1
"""


def epoch_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Training speed between consecutive validations of every run: epochs and
    seconds since the previous validation and their ratio (NULL for a run's
    first validation or when no time passed).  The window is per run, whose
    validations are bounded by its epochs / validation interval."""
    m = run_metrics_table(spark, root).select("run_id", "epoch", "elapsed_seconds")
    w = Window.partitionBy("run_id").orderBy("epoch")
    d_epochs = F.col("epoch") - F.lag("epoch").over(w)
    d_secs = F.col("elapsed_seconds") - F.lag("elapsed_seconds").over(w)
    out = m.select("run_id", "epoch", d_epochs.alias("epochs"), d_secs.alias("seconds"))
    return out.withColumn("epochs_per_second",
                          F.when(F.col("seconds") > 0, F.col("epochs") / F.col("seconds")))


EPOCH_SPEED_PROFILE_SQL = f"""
SELECT run_id, epoch, epochs, seconds, CASE WHEN seconds > 0 THEN epochs / seconds END AS epochs_per_second
FROM (SELECT run_id, epoch, epoch - lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) AS epochs,
             elapsed_seconds - lag(elapsed_seconds) OVER (PARTITION BY run_id ORDER BY epoch) AS seconds
      FROM {_CLEAN_LOG})
"""
