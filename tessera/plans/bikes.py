"""Bike-rental jobs: the current reading per station hour, the hourly grid,
24-hour day sequences, their splits and batches, and a recurrent-cell scan.

Readings can arrive twice, late, or corrected under a new id; the truth for a
station hour is the reading with the latest ``recorded_at`` (then the larger
``reading_id``).  Day sequences group by (station, day), 24 rows per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import latest_per_key, merge_latest, read_merged
from tessera.operators.ranking import assign_split, fraction_counts, hash_rank
from tessera.session import shared_dir
from tessera.sources.tables import read_table
from tessera.sources.weights import load_latest_model

SEED = 42
HOUR_KEY = ["station_id", "dteday", "hr"]
ARRIVAL_ORDER = ["recorded_at", "reading_id"]
CURRENT_COLUMNS = ["station_id", "dteday", "hr", "reading_id", "cnt", "registered", "casual", "recorded_at"]
CURRENT_SCHEMA = ("station_id bigint, dteday string, hr int, reading_id bigint, cnt int, registered int, "
                  "casual int, recorded_at timestamp, month string")
X_FIELDS = ["reading_id", "day", "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
            "temp_z", "atemp", "hum", "windspeed", "casual", "registered"]


def current_readings(readings: DataFrame, columns=None) -> DataFrame:
    """One reading per station hour: the latest arrival wins."""
    cols = columns or readings.columns
    return latest_per_key(readings.select(*cols), HOUR_KEY, ARRIVAL_ORDER)


def upsert_readings(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge one arriving batch into the current-readings table at ``path``
    (partitioned by month, so late readings rewrite only the months they
    touch); replaying a batch changes nothing."""
    rows = batch.select(*CURRENT_COLUMNS).withColumn("month", F.substring("dteday", 1, 7))
    merge_latest(spark, path, rows, [*HOUR_KEY, "month"], ARRIVAL_ORDER, "month", schema=CURRENT_SCHEMA)


def bike_reading_upsert(spark: SparkSession, root: str, path: str | None = None, n_batches: int = 3) -> DataFrame:
    """Merge the readings table into a persisted current table as it arrives:
    here in ``n_batches`` arrival batches (cut by a hash of the reading id)."""
    readings = read_table(spark, root, "bike_hours")
    if path is None:
        from tessera.session import fresh_dir
        path = fresh_dir(spark, "current-readings")
    for b in range(n_batches):
        batch = readings.where(F.pmod(F.xxhash64("reading_id"), F.lit(n_batches)) == b)
        upsert_readings(spark, path, batch)
    return read_merged(spark, path, CURRENT_COLUMNS, CURRENT_SCHEMA, "month")


def hour_index(dteday: Column, hr: Column) -> Column:
    """Hours since 1970-01-01 of a (date text, hour) pair: integer arithmetic,
    independent of the session time zone and of daylight-saving changes."""
    return F.datediff(F.to_date(dteday), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + hr


def bike_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "bike_hours")
    kept = current_readings(raw, HOUR_KEY + ARRIVAL_ORDER + ["cnt", "weathersit"])
    copies = raw.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("copies"))
    idx = hour_index(F.col("dteday"), F.col("hr"))
    span = kept.groupBy("station_id").agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"))
    grid = span.select("station_id", F.explode(F.sequence("lo", "hi")).alias("h"))
    grid = grid.select("station_id",
                       F.date_format(F.date_add(F.lit("1970-01-01").cast("date"),
                                                F.floor(F.col("h") / 24).cast("int")), "yyyy-MM-dd").alias("dteday"),
                       F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hr"))
    out = grid.join(kept, HOUR_KEY, "left").join(copies, HOUR_KEY, "left")
    return out.select("station_id", "dteday", "hr", "cnt", "weathersit",
                      F.col("reading_id").isNull().alias("missing"),
                      F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))


def complete_days(spark: SparkSession, root: str) -> DataFrame:
    """Kept readings of station days that have all 24 hours."""
    kept = current_readings(read_table(spark, root, "bike_hours"))
    full = kept.groupBy("station_id", "dteday").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 24)
    return kept.join(full.select("station_id", "dteday"), ["station_id", "dteday"], "left_semi")


def day_sequence_table(hours: DataFrame) -> DataFrame:
    stats = hours.agg(F.avg("temp").alias("_tm"), F.stddev_samp("temp").alias("_ts"))
    h = hours.crossJoin(F.broadcast(stats)).withColumn(
        "temp_z", F.try_divide(F.col("temp") - F.col("_tm"), F.col("_ts")))
    h = h.withColumn("day", F.dayofmonth(F.to_date("dteday")))
    weather = [F.when(F.col("weathersit") == k, 1.0).otherwise(0.0) for k in range(1, 5)]
    vec = F.array(*[F.col(c).cast("double") for c in X_FIELDS], *weather)
    seq = h.groupBy("station_id", "dteday").agg(
        F.array_sort(F.collect_list(F.struct("hr", vec.alias("x"), F.col("cnt").cast("double").alias("y"))))
        .alias("_s"))
    return seq.select("station_id", "dteday", F.transform("_s", lambda e: e["x"]).alias("x"),
                      F.transform("_s", lambda e: e["y"]).alias("y"))


def bike_day_sequences(spark: SparkSession, root: str) -> DataFrame:
    return day_sequence_table(complete_days(spark, root))


def bike_sequence_batches(spark: SparkSession, root: str, seed=SEED, batch_size: int = 32) -> DataFrame:
    """Day sequences with their split and batch.  Both are dealt on the days' keys alone;
    the sequences are already grouped by these keys, so joining them moves no sequence."""
    shared_dir(spark)
    hours = complete_days(spark, root)
    days = hours.select("station_id", "dteday").distinct().withColumn("_key", F.concat_ws(":", F.col("station_id").cast("string"), "dteday")).checkpoint()
    days = assign_split(days, "_key", ["train", "validation", "test"], fraction_counts([0.7, 0.2, 0.1]), seed)
    train = hash_rank(days.where(F.col("split") == "train"), "_key", seed, "batch", 1, out="_r", total="_t")
    train = train.withColumn("batch_id", F.when(
        F.col("_r") < F.floor(F.col("_t") / batch_size) * batch_size,
        F.floor(F.col("_r") / batch_size)).cast("int")).drop("_r", "_t")
    rest = days.where(F.col("split") != "train").withColumn("batch_id", F.lit(None).cast("int"))
    return day_sequence_table(hours).join(train.unionByName(rest), ["station_id", "dteday"]).select(
        "station_id", "dteday", "split", "batch_id", "x", "y")


RNN_INPUTS = [X_FIELDS.index("temp_z"), X_FIELDS.index("hum"), X_FIELDS.index("windspeed")]


def recurrent_scan(seq: DataFrame, wx, bx, wh, bh, inputs=RNN_INPUTS) -> DataFrame:
    """Hidden state after every step of ``h = tanh(Wx x + bx + Wh h + bh)``
    from h = 0.  Each Arrow batch of day sequences is scanned at once in NumPy
    (one matrix step per hour for all sequences of the batch); the weights
    are a few dozen numbers captured in the task closure.  A NULL input makes
    that and every later state of the sequence NULL."""
    wx, bx, wh, bh = (np.asarray(a, dtype=np.float64) for a in (wx, bx, wh, bh))
    cols = list(inputs)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            lengths = pdf["x"].map(len).to_numpy()
            for length in np.unique(lengths):
                grp = pdf[lengths == length]
                x = np.array([[[np.nan if row[j] is None else row[j] for j in cols] for row in seq_x]
                              for seq_x in grp["x"]], dtype=np.float64).reshape(len(grp), length, len(cols))
                h = np.zeros((len(grp), len(bx)))
                dead = np.zeros(len(grp), dtype=bool)
                states = []
                for t in range(length):
                    dead |= np.isnan(x[:, t]).any(axis=1)
                    h = np.tanh(x[:, t] @ wx.T + bx + h @ wh.T + bh)
                    h[dead] = 0.0
                    states.append([None if d else list(v) for v, d in zip(h, dead)])
                n = len(grp)
                parts.append(pd.DataFrame({
                    "station_id": np.repeat(grp["station_id"].to_numpy(), length),
                    "dteday": np.repeat(grp["dteday"].to_numpy(), length),
                    "hr": np.tile(np.arange(length, dtype=np.int32), n),
                    "h": [states[t][i] for i in range(n) for t in range(length)]}))
            yield pd.concat(parts, ignore_index=True)

    return (seq.select("station_id", "dteday", "x")
            .mapInPandas(run, "station_id bigint, dteday string, hr int, h array<double>"))


def recurrent_state_scan(spark: SparkSession, root: str) -> DataFrame:
    layers = load_latest_model(spark, root, "sequence_rnn")
    inp = next(layer for layer in layers if layer["kind"] == "rnn_cell_input")
    hid = next(layer for layer in layers if layer["kind"] == "rnn_cell_hidden")
    seq = bike_day_sequences(spark, root)
    return recurrent_scan(seq, inp["weight"].tolist(), inp["bias"].tolist(), hid["weight"].tolist(),
                          hid["bias"].tolist())


_KEPT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, dteday, hr
   ORDER BY recorded_at DESC, reading_id DESC) AS _k FROM bike_hours) WHERE _k = 1)"""

BIKE_READING_UPSERT_SQL = f"""
SELECT station_id, dteday, hr, reading_id, cnt, registered, casual, recorded_at FROM {_KEPT}
"""

BIKE_HOUR_GRID_SQL = f"""
WITH k AS {_KEPT},
c AS (SELECT station_id, dteday, hr, count(*) AS copies FROM bike_hours GROUP BY ALL),
s AS (SELECT station_id, min(CAST(dteday AS TIMESTAMP) + hr * INTERVAL 1 HOUR) AS lo,
             max(CAST(dteday AS TIMESTAMP) + hr * INTERVAL 1 HOUR) AS hi FROM k GROUP BY station_id),
g AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t FROM s)
SELECT g.station_id, strftime(g.t, '%Y-%m-%d') AS dteday, CAST(hour(g.t) AS INTEGER) AS hr, k.cnt, k.weathersit,
  k.reading_id IS NULL AS missing, coalesce(c.copies, 0) AS copies
FROM g LEFT JOIN k ON k.station_id = g.station_id AND k.dteday = strftime(g.t, '%Y-%m-%d') AND k.hr = hour(g.t)
LEFT JOIN c ON c.station_id = g.station_id AND c.dteday = strftime(g.t, '%Y-%m-%d') AND c.hr = hour(g.t)
"""

BIKE_DAY_SEQUENCES_SQL = f"""
WITH k AS {_KEPT},
f AS (SELECT * FROM k WHERE (station_id, dteday) IN
      (SELECT (station_id, dteday) FROM k GROUP BY station_id, dteday HAVING count(*) = 24)),
z AS (SELECT *, (temp - avg(temp) OVER ()) / stddev_samp(temp) OVER () AS temp_z FROM f)
SELECT station_id, dteday,
  list([CAST(reading_id AS DOUBLE), CAST(day(CAST(dteday AS DATE)) AS DOUBLE), season, yr, mnth, hr, holiday,
        weekday, workingday, temp_z, atemp, hum, windspeed, casual, registered,
        CASE WHEN weathersit = 1 THEN 1.0 ELSE 0.0 END, CASE WHEN weathersit = 2 THEN 1.0 ELSE 0.0 END,
        CASE WHEN weathersit = 3 THEN 1.0 ELSE 0.0 END, CASE WHEN weathersit = 4 THEN 1.0 ELSE 0.0 END]::DOUBLE[]
       ORDER BY hr) AS x,
  list(CAST(cnt AS DOUBLE) ORDER BY hr) AS y
FROM z GROUP BY station_id, dteday
"""

_KEY = "CAST(station_id AS VARCHAR) || ':' || dteday"

BIKE_SEQUENCE_BATCHES_SQL = f"""
WITH d AS ({BIKE_DAY_SEQUENCES_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:split:' || {_KEY}), 1, 8))::BIGINT, {_KEY}) - 1 AS r,
             count(*) OVER () AS n FROM d),
s AS (SELECT *, CASE WHEN r < (n * 7) // 10 + (CASE WHEN n - (n * 7) // 10 - (n * 2) // 10 - n // 10 > 0 THEN 1 ELSE 0 END)
                       THEN 'train'
                     WHEN r < (n * 7) // 10 + (n * 2) // 10
                              + (CASE WHEN n - (n * 7) // 10 - (n * 2) // 10 - n // 10 > 0 THEN 1 ELSE 0 END)
                              + (CASE WHEN n - (n * 7) // 10 - (n * 2) // 10 - n // 10 > 1 THEN 1 ELSE 0 END)
                       THEN 'validation' ELSE 'test' END AS split FROM r),
b AS (SELECT station_id, dteday,
             row_number() OVER (ORDER BY ('0x' || substr(md5('42:batch:1:' || {_KEY}), 1, 8))::BIGINT, {_KEY}) - 1 AS q,
             count(*) OVER () AS m FROM s WHERE split = 'train')
SELECT s.station_id, s.dteday, s.split,
  CASE WHEN b.q < (b.m // 32) * 32 THEN CAST(b.q // 32 AS INTEGER) END AS batch_id, s.x, s.y
FROM s LEFT JOIN b USING (station_id, dteday)
"""


def _rnn_sql() -> str:
    cur = ("(SELECT w.* FROM model_weights w JOIN (SELECT model_key, max({'s': saved_at, 'r': run_id}) AS v "
           "FROM model_weights GROUP BY model_key) c ON w.model_key = c.model_key AND w.saved_at = c.v.s "
           "AND w.run_id = c.v.r WHERE w.model_key = 'sequence_rnn')")
    wts = (f"wt AS (SELECT max(CASE WHEN kind = 'rnn_cell_input' AND param = 'weight' THEN data END) AS wx, "
           f"max(CASE WHEN kind = 'rnn_cell_input' AND param = 'bias' THEN data END) AS bx, "
           f"max(CASE WHEN kind = 'rnn_cell_hidden' AND param = 'weight' THEN data END) AS wh, "
           f"max(CASE WHEN kind = 'rnn_cell_hidden' AND param = 'bias' THEN data END) AS bh FROM {cur})")
    xs = [f"d.x[s.t + 2][{j + 1}]" for j in (RNN_INPUTS[0], RNN_INPUTS[1], RNN_INPUTS[2])]
    x0 = [f"d.x[1][{j + 1}]" for j in RNN_INPUTS]

    def cell(i, x, h):
        terms = [f"wt.wx[{i * 3 + j + 1}] * {x[j]}" for j in range(3)]
        terms += [f"wt.wh[{i * 4 + k + 1}] * {h[k]}" for k in range(4)] if h else []
        return f"tanh({' + '.join(terms)} + wt.bx[{i + 1}] + wt.bh[{i + 1}])"

    prev = [f"s.h{k}" for k in range(4)]
    init = ", ".join(f"{cell(i, x0, None)} AS h{i}" for i in range(4))
    step = ", ".join(f"{cell(i, xs, prev)}" for i in range(4))
    return f"""
WITH RECURSIVE d AS ({BIKE_DAY_SEQUENCES_SQL}), {wts},
s(station_id, dteday, t, h0, h1, h2, h3) AS (
  SELECT d.station_id, d.dteday, 0, {init} FROM d, wt
  UNION ALL
  SELECT s.station_id, s.dteday, s.t + 1, {step}
  FROM s JOIN d ON d.station_id = s.station_id AND d.dteday = s.dteday, wt
  WHERE s.t + 1 < len(d.x))
SELECT station_id, dteday, CAST(t AS INTEGER) AS hr,
  CASE WHEN h0 IS NULL OR h1 IS NULL OR h2 IS NULL OR h3 IS NULL THEN NULL ELSE [h0, h1, h2, h3] END AS h FROM s
"""


RECURRENT_STATE_SCAN_SQL = _rnn_sql()
