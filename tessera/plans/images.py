"""Image catalogue jobs: validation and quarantine, tensors, statistics,
classifier inputs and batches, feature maps, resizing and model scoring.

Every job reads the ``images`` table (and, for models, the current version from
``model_weights``).  Heavy per-image work runs as NumPy on stacked Arrow
batches; everything else (filters, splits, ranks, aggregates) is plain
DataFrame code.  Model parameters are the only data collected to the driver and
are shipped to tasks as one broadcast variable.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import kernels as K
from tessera.functions.activations import argmax
from tessera.operators.convnets import score_network
from tessera.operators.media import (channel_moments, decode_tensors, good_condition,
                                     good_images, image_status, map_image_groups,
                                     normalized_features, tensor_channels)
from tessera.operators.ranking import assign_batches, assign_split
from tessera.operators.udf import pipeline
from tessera.sources.tables import read_table
from tessera.sources.weights import load_latest_model

SEED = 42
BATCH_SIZE = 2048

# Class vocabulary of the colour collection, label 0..9 in order.
COLOUR_CLASSES = ["airplane", "automobile", "bird", "cat", "deer", "dog", "frog", "horse",
                  "ship", "truck"]


def images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


# ------------------------------------------------------------------ catalogue

def image_ingest_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check every image row, store good images partitioned by collection and
    split under ``out_dir/good`` and bad rows with their reason under
    ``out_dir/quarantine`` (``out_dir`` is a fresh folder by default).  Each
    output is its own filtered scan of the catalogue: re-reading is cheaper
    than materialising every image once more."""
    checked = image_status(images(spark, root))
    if out_dir is None:
        from tessera.session import fresh_dir
        out_dir = fresh_dir(spark, "image-ingest")
    if out_dir:
        (checked.where(F.col("status") == "good").drop("status", "reason")
         .write.mode("overwrite").partitionBy("collection", "split").parquet(f"{out_dir}/good"))
        (checked.where(F.col("status") == "bad")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return checked.select("image_id", "collection", "split", "status", "reason")


def store_good_images(spark: SparkSession, root: str, path: str) -> None:
    (good_images(images(spark, root)).write.mode("overwrite")
     .partitionBy("collection", "split").parquet(path))


def read_split(spark: SparkSession, path: str, collection: str, split: str) -> DataFrame:
    """Read one stored split; the filter on partition columns prunes every
    other partition's files from the scan."""
    schema = ("image_id bigint, path string, label bigint, height int, width int, n_channels int, "
              "data binary, collection string, split string")
    df = spark.read.schema(schema).parquet(path)
    return (df.where((F.col("collection") == collection) & (F.col("split") == split))
            .select("image_id", "label", "height", "width", "n_channels", "data"))


def named_split_read(spark: SparkSession, root: str, path: str | None = None,
                     collection: str = "digits", split: str = "test") -> DataFrame:
    if path is None:
        from tessera.session import fresh_dir
        path = fresh_dir(spark, "good-images")
    store_good_images(spark, root, path)
    return read_split(spark, path, collection, split)


def image_tensors(spark: SparkSession, root: str) -> DataFrame:
    return decode_tensors(images(spark, root))


def image_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    train = images(spark, root).where(F.col("split") == "train")
    return channel_moments(train, ["collection"])


def class_vocabulary(spark: SparkSession) -> DataFrame:
    """Fixed class names per collection (22 rows, broadcast)."""
    rows = ([("colour", i, n) for i, n in enumerate(COLOUR_CLASSES)]
            + [("digits", i, str(i)) for i in range(10)]
            + [("photos", i, f"class_{i}") for i in range(2)])
    return spark.createDataFrame(rows, "collection string, label bigint, label_name string")


def class_name_decoding(spark: SparkSession, root: str) -> DataFrame:
    df = images(spark, root).where(F.col("label").isNotNull()).select("image_id", "collection", "label")
    return df.join(F.broadcast(class_vocabulary(spark)), ["collection", "label"], "left").select(
        "image_id", "collection", "label", "label_name")


def first_image_per_class(spark: SparkSession, root: str) -> DataFrame:
    df = good_images(images(spark, root)).where(F.col("label").isNotNull())
    first = df.groupBy("collection", "label").agg(F.min(F.struct("image_id", "path")).alias("f"))
    return first.select("collection", "label", "f.image_id", "f.path")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distinct C x H x W shapes and the pixel range per collection and
    split.  Pixel minima and maxima come from one pass over the decoded
    pixels; everything else is a single aggregate over the catalogue."""
    df = images(spark, root)
    good = good_condition()
    shape = F.concat_ws("x", tensor_channels(F.col("n_channels")).cast("string"),
                        F.col("height").cast("string"), F.col("width").cast("string"))
    counts = df.groupBy("collection", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(good & F.col("label").isNotNull(), 1)).alias("labelled"),
        F.array_sort(F.collect_set(F.when(good, shape))).alias("shapes"))

    def fn(x, grp):
        flat = x.reshape(x.shape[0], -1)
        return {"lo": flat.min(axis=1), "hi": flat.max(axis=1)}

    ranges = (map_image_groups(good_images(df), ["collection", "split"],
                               "collection string, split string, lo double, hi double", fn)
              .groupBy("collection", "split")
              .agg(F.min("lo").alias("min_value"), F.max("hi").alias("max_value")))
    return counts.join(ranges, ["collection", "split"], "left").select(
        "collection", "split", "rows", "good", "labelled", "shapes", "min_value", "max_value")


# ------------------------------------------------------------------ classifier inputs

def classifier_rows(df: DataFrame, seed=SEED) -> DataFrame:
    """Good labelled digit and colour images with validation held out: per
    collection floor(n / 12) of the n train images become 'validation'."""
    rows = (good_images(df).where(F.col("label").isNotNull() & F.col("collection").isin("digits", "colour"))
            .select("image_id", "collection", "split", "label"))
    train = rows.where(F.col("split") == "train")
    rest = rows.where(F.col("split") != "train")

    def sizes(n):
        val = F.floor(n / F.lit(12)).cast("long")
        return [n - val, val]

    train = assign_split(train.drop("split"), "image_id", ["train", "validation"], sizes, seed,
                         by=["collection"])
    return train.unionByName(rest)


def feature_vectors(df: DataFrame, keep: list[str]) -> DataFrame:
    """Normalised, flattened channel-first features (fixed per-collection
    constants) for digit and colour images; ``keep`` must name ``collection``."""
    fields = {"image_id": "bigint", "collection": "string", "split": "string", "label": "bigint",
              "batch_id": "int"}
    schema = ", ".join([f"{k} {fields[k]}" for k in keep] + ["features array<double>"])

    def fn(x, grp):
        out = np.empty((x.shape[0], x[0].size))
        colls = grp["collection"].to_numpy()
        for coll in set(colls):
            mask = colls == coll
            out[mask] = normalized_features(x[mask], coll)
        return {"features": list(out)}

    return map_image_groups(df, keep, schema, fn)


def image_set_batch_table(df: DataFrame, seed=SEED, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Splits and batch ids are dealt on the ids alone (the ranking windows
    never move pixel data); the dealt ids, a small table, are then joined to
    the images (AQE broadcasts them from their measured size) and the
    features computed in one narrow map."""
    rows = classifier_rows(df, seed)
    train = assign_batches(rows.where(F.col("split") == "train"), "image_id", batch_size, seed,
                           epoch=1, by=["collection"])
    others = rows.where(F.col("split") != "train").withColumn("batch_id", F.lit(None).cast("int"))
    dealt = train.unionByName(others).join(
        df.select("image_id", "height", "width", "n_channels", "data"), "image_id")
    feats = feature_vectors(dealt, ["image_id", "collection", "split", "batch_id", "label"])
    return feats.select("image_id", "collection", "split", "batch_id", "label", "features")


def image_set_batches(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    return image_set_batch_table(images(spark, root), seed)


def dropout_masks(spark: SparkSession, root: str, p: float = 0.5, seed=SEED,
                  training: bool = True) -> DataFrame:
    """Training-time dropout of every feature vector: an element is zeroed when
    the hash of ``(seed, image_id, position)`` falls below p, else scaled by
    1 / (1 - p).  The 64-bit hash runs JVM-side per element."""
    f = image_set_batches(spark, root, seed).select("image_id", "features")
    if not training:
        return f.select("image_id", F.col("features").alias("values"))
    scale = 1.0 / (1.0 - p)
    threshold = int(p * 2 ** 32)

    def drop(v, i):
        u = F.pmod(F.xxhash64(F.lit(seed), F.col("image_id"), i), F.lit(2 ** 32))
        return F.when(u < F.lit(threshold), F.lit(0.0)).otherwise(v * F.lit(scale))

    return f.select("image_id", F.transform("features", drop).alias("values"))


# ------------------------------------------------------------------ feature maps

def _in_collection(name: str):
    return lambda df: df.where(F.col("collection") == name)


def digit_images(df: DataFrame) -> DataFrame:
    """Good images of the digits collection (the shared scoring input, used
    unchanged by batch and stream scoring)."""
    return pipeline(good_images, _in_collection("digits"))(df)


def _digit_inputs(x: np.ndarray) -> np.ndarray:
    return normalized_features(x, "digits").reshape(x.shape)


def _first_conv(spark: SparkSession, root: str):
    layers = load_latest_model(spark, root, "digits_cnn")
    conv = next(layer for layer in layers if layer["kind"] == "conv")
    return spark.sparkContext.broadcast((conv["weight"], conv.get("bias")))


def _map_conv(spark, root, schema, post):
    bc = _first_conv(spark, root)

    def fn(x, grp):
        w, b = bc.value
        maps = K.conv2d(_digit_inputs(x), w, b)
        return post(maps)

    return map_image_groups(digit_images(images(spark, root)), ["image_id"], schema, fn)


def conv_feature_maps(spark: SparkSession, root: str) -> DataFrame:
    def post(maps):
        n = maps.shape[0]
        return {"shape": [list(maps.shape[1:])] * n, "values": list(maps.reshape(n, -1))}
    return _map_conv(spark, root, "image_id bigint, shape array<int>, values array<double>", post)


def pooled_feature_maps(spark: SparkSession, root: str) -> DataFrame:
    def post(maps):
        a = np.maximum(maps, 0.0)
        n = a.shape[0]
        return {"pooled": list(K.maxpool2d(a, 2, 2).reshape(n, -1)),
                "channel_means": list(a.mean(axis=(2, 3)))}
    return _map_conv(spark, root, "image_id bigint, pooled array<double>, channel_means array<double>",
                     post)


def layer_norm_features(spark: SparkSession, root: str, eps: float = 1e-5) -> DataFrame:
    def post(maps):
        n = maps.shape[0]
        flat = maps.reshape(n, -1)
        mu = flat.mean(axis=1, keepdims=True)
        var = flat.var(axis=1, keepdims=True)
        return {"values": list((flat - mu) / np.sqrt(var + eps))}
    return _map_conv(spark, root, "image_id bigint, values array<double>", post)


def local_response_norm(spark: SparkSession, root: str, size: int = 3, alpha: float = 1e-4,
                        beta: float = 0.75, k: float = 2.0) -> DataFrame:
    def post(maps):
        a = np.maximum(maps, 0.0)
        out = K.local_response_norm(a, size, alpha, beta, k)
        return {"values": list(out.reshape(out.shape[0], -1))}
    return _map_conv(spark, root, "image_id bigint, values array<double>", post)


def batch_norm_features(spark: SparkSession, root: str, eps: float = 1e-5) -> DataFrame:
    """Per-channel normalisation across all digit images.  Pass one sums
    (n, mean, M2) per image and channel and merges them into six channel
    statistics; pass two recomputes the maps and applies them (recomputing
    is cheaper than storing 3,456 values per image)."""
    per_image = _map_conv(
        spark, root, "image_id bigint, n bigint, mean array<double>, m2 array<double>",
        lambda maps: {"n": [maps.shape[2] * maps.shape[3]] * maps.shape[0],
                      "mean": list(maps.mean(axis=(2, 3))),
                      "m2": list(((maps - maps.mean(axis=(2, 3), keepdims=True)) ** 2).sum(axis=(2, 3)))})
    e = per_image.select("n", F.posexplode(F.arrays_zip("mean", "m2")).alias("c", "z"))
    stats = (e.groupBy("c").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("z.mean")).alias("s"),
                                F.sum("z.m2").alias("m2"),
                                F.sum(F.col("n") * F.col("z.mean") * F.col("z.mean")).alias("ss"))
             .orderBy("c").collect())
    mean = np.array([r["s"] / r["n"] for r in stats])
    var = np.array([(r["m2"] + r["ss"] - r["n"] * (r["s"] / r["n"]) ** 2) / r["n"] for r in stats])
    bc = spark.sparkContext.broadcast((mean, var))

    def post(maps):
        mu, v = bc.value
        out = (maps - mu[None, :, None, None]) / np.sqrt(v[None, :, None, None] + eps)
        return {"values": list(out.reshape(out.shape[0], -1))}
    return _map_conv(spark, root, "image_id bigint, values array<double>", post)


def row_matmul(spark: SparkSession, root: str) -> DataFrame:
    """G = M M^T per digit image (M the 28 x 28 matrix of byte / 255)."""
    def fn(x, grp):
        m = x[:, 0]
        g = np.einsum("nik,njk->nij", m, m)
        return {"values": list(g.reshape(g.shape[0], -1))}
    return map_image_groups(digit_images(images(spark, root)), ["image_id"],
                            "image_id bigint, values array<double>", fn)


def image_resize(spark: SparkSession, root: str, size: int = 256) -> DataFrame:
    photos = good_images(images(spark, root)).where(F.col("collection") == "photos")

    def fn(x, grp):
        out = [K.resize_bilinear(img, size, size).astype(np.float32) for img in x]
        return {"shape": [[x.shape[1], size, size]] * len(out), "values": [o.ravel() for o in out]}

    return map_image_groups(photos, ["image_id"], "image_id bigint, shape array<int>, values array<float>", fn)


# ------------------------------------------------------------------ scoring

def score_images(spark: SparkSession, df: DataFrame, layers: list[dict], keep: list[str],
                 collection: str = "digits") -> DataFrame:
    """Class scores of a layer list for every image row of ``df`` (inputs
    normalised with the collection's constants); the layers are broadcast."""
    bc = spark.sparkContext.broadcast(layers)
    fields = {"image_id": "bigint", "label": "bigint", "split": "string", "collection": "string"}
    schema = ", ".join([f"{k} {fields[k]}" for k in keep] + ["scores array<double>"])

    def fn(x, grp):
        feats = normalized_features(x, collection).reshape(x.shape)
        return {"scores": list(K.forward(bc.value, feats))}

    return map_image_groups(df, keep, schema, fn)


def colour_network_scoring(df: DataFrame, layers: list[dict], params: dict) -> DataFrame:
    """Scores of every good 3 x 32 x 32 colour image by a deep network, such as ``sources.networks`` loads."""
    whole = (F.col("collection") == "colour") & (tensor_channels(F.col("n_channels")) == 3) & (F.col("height") == 32) & (F.col("width") == 32)
    return score_network(good_images(df).where(whole), layers, params, "colour")


def _test_digits(spark, root, labelled=True):
    df = digit_images(images(spark, root)).where(F.col("split") == "test")
    return df.where(F.col("label").isNotNull()) if labelled else df


def digits_cnn_scoring(spark: SparkSession, root: str) -> DataFrame:
    layers = load_latest_model(spark, root, "digits_cnn")
    s = score_images(spark, digit_images(images(spark, root)), layers, ["image_id"])
    return s.select("image_id", "scores", argmax(F.col("scores")).alias("predicted"))


def image_classifier_test(spark: SparkSession, root: str) -> DataFrame:
    layers = load_latest_model(spark, root, "digits_fcn")
    s = score_images(spark, _test_digits(spark, root), layers, ["image_id", "label"])
    hit = (argmax(F.col("scores")).cast("bigint") == F.col("label")).cast("long")
    return s.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")) \
        .select("rows", "correct",
                F.when(F.col("rows") > 0, F.lit(100.0) * F.col("correct") / F.col("rows")).alias("accuracy"))


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    layers = load_latest_model(spark, root, "digits_fcn")
    bc = spark.sparkContext.broadcast(layers)

    def fn(x, grp):
        z = K.forward(bc.value, normalized_features(x, "digits").reshape(x.shape))
        return {"probs": list(K.softmax(z))}

    return map_image_groups(_test_digits(spark, root, labelled=False), ["image_id"],
                            "image_id bigint, probs array<double>", fn)


def classification_loss(spark: SparkSession, root: str) -> DataFrame:
    layers = load_latest_model(spark, root, "digits_fcn")
    bc = spark.sparkContext.broadcast(layers)

    def fn(x, grp):
        z = K.forward(bc.value, normalized_features(x, "digits").reshape(x.shape))
        labels = grp["label"].to_numpy().astype(int)
        return {"loss": K.log_sum_exp(z) - z[np.arange(len(z)), labels]}

    per = map_image_groups(_test_digits(spark, root), ["image_id", "label"],
                           "image_id bigint, label bigint, loss double", fn)
    return per.agg(F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("loss"))


_GOOD = "(height > 0 AND width > 0 AND n_channels > 0 AND octet_length(data) = height * width * n_channels)"
_BYTE = "('0x' || substr(hex(data), 2 * ({k}) + 1, 2))::INTEGER"

IMAGE_INGEST_VALIDATION_SQL = """
SELECT image_id, collection, split,
  CASE WHEN height <= 0 OR width <= 0 OR n_channels <= 0 OR octet_length(data) <> height * width * n_channels
       THEN 'bad' ELSE 'good' END AS status,
  CASE WHEN height <= 0 OR width <= 0 OR n_channels <= 0 THEN 'undecodable'
       WHEN octet_length(data) <> height * width * n_channels THEN 'size_mismatch' END AS reason
FROM images
"""

CLASS_NAME_DECODING_SQL = """
SELECT image_id, collection, label,
  CASE WHEN collection = 'colour' AND label BETWEEN 0 AND 9
         THEN ['airplane', 'automobile', 'bird', 'cat', 'deer', 'dog', 'frog', 'horse', 'ship', 'truck'][label + 1]
       WHEN collection = 'digits' AND label BETWEEN 0 AND 9 THEN CAST(label AS VARCHAR)
       WHEN collection = 'photos' AND label BETWEEN 0 AND 1 THEN 'class_' || CAST(label AS VARCHAR) END AS label_name
FROM images WHERE label IS NOT NULL
"""

FIRST_IMAGE_PER_CLASS_SQL = f"""
SELECT collection, label, min(image_id) AS image_id, arg_min(path, image_id) AS path
FROM images WHERE label IS NOT NULL AND {_GOOD} GROUP BY collection, label
"""

IMAGE_TENSORS_SQL = f"""
SELECT image_id, [CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END, height, width] AS shape,
  list_transform(range((CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END) * height * width),
    lambda i: CAST({_BYTE.format(k="(i % (height * width)) * n_channels + i // (height * width)")} / 255.0 AS FLOAT)) AS values
FROM images WHERE {_GOOD}
"""

IMAGE_CHANNEL_STATS_SQL = f"""
WITH px AS (
  SELECT collection, height, width, n_channels, data,
         unnest(range(height * width * n_channels)) AS k
  FROM images WHERE split = 'train' AND {_GOOD}),
v AS (SELECT collection, CAST(k % n_channels AS INTEGER) AS channel,
             CAST(CAST({_BYTE.format(k="k")} / 255.0 AS FLOAT) AS DOUBLE) AS x
      FROM px WHERE k % n_channels < CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END)
SELECT collection, channel, count(*) AS pixels, avg(x) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(x) END AS std
FROM v GROUP BY collection, channel
"""

DATASET_PROFILE_SQL = f"""
WITH px AS (
  SELECT collection, split, {_BYTE.format(k="k")} / 255.0 AS x
  FROM (SELECT *, unnest(range(height * width * n_channels)) AS k FROM images WHERE {_GOOD})
  WHERE k % n_channels < CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END),
r AS (SELECT collection, split, min(x) AS min_value, max(x) AS max_value FROM px GROUP BY ALL),
c AS (SELECT collection, split, count(*) AS rows, count(*) FILTER (WHERE {_GOOD}) AS good,
        count(*) FILTER (WHERE {_GOOD} AND label IS NOT NULL) AS labelled,
        list_sort(list_distinct(list(CASE WHEN {_GOOD} THEN
          CAST(CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END AS VARCHAR) || 'x' || CAST(height AS VARCHAR)
          || 'x' || CAST(width AS VARCHAR) END))) AS shapes
      FROM images GROUP BY ALL)
SELECT c.collection, c.split, rows, good, labelled, shapes, min_value, max_value
FROM c LEFT JOIN r USING (collection, split)
"""


# ------------------------------------------------------------------ user sample functions

def brightness_histogram(pdf):
    """Example user decoder: luminance histogram (16 bins) and mean brightness
    of each good image, computed from its raw bytes."""
    import pandas as pd
    rows = []
    for image_id, collection, h, w, c, data in zip(pdf["image_id"], pdf["collection"], pdf["height"],
                                                   pdf["width"], pdf["n_channels"], pdf["data"]):
        px = np.frombuffer(data, np.uint8).reshape(h, w, c).astype(np.float64)
        lum = px[:, :, 0] if c == 1 else px[:, :, :3] @ np.array([0.299, 0.587, 0.114])
        hist = np.histogram(lum, bins=16, range=(0, 256))[0]
        rows.append((image_id, collection, float(lum.mean() / 255.0), hist.astype(np.int64)))
    return pd.DataFrame(rows, columns=["image_id", "collection", "brightness", "histogram"])


def custom_sample_transform(spark: SparkSession, root: str, fn=brightness_histogram,
                            schema: str = "image_id bigint, collection string, brightness double, "
                                          "histogram array<bigint>") -> DataFrame:
    """Run a user-supplied function over batches of good images."""
    from tessera.operators.udf import map_samples
    return map_samples(good_images(images(spark, root)), fn, schema,
                       ["image_id", "collection", "height", "width", "n_channels", "data"])


NAMED_SPLIT_READ_SQL = f"""
SELECT image_id, label, height, width, n_channels, data FROM images
WHERE collection = 'digits' AND split = 'test' AND {_GOOD}
"""


def _hash_sql(prefix: str, col: str) -> str:
    return f"('0x' || substr(md5('{prefix}' || CAST({col} AS VARCHAR)), 1, 8))::BIGINT"


_CH = "CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END"
_MEAN = "CASE WHEN collection = 'digits' THEN 0.1307 ELSE [0.4915, 0.4823, 0.4468][c + 1] END"
_STD = "CASE WHEN collection = 'digits' THEN 0.3081 ELSE [0.2470, 0.2435, 0.2616][c + 1] END"

IMAGE_SET_BATCHES_SQL = f"""
WITH g AS (SELECT * FROM images WHERE {_GOOD} AND label IS NOT NULL AND collection IN ('digits', 'colour')),
tr AS (SELECT image_id, collection, row_number() OVER (PARTITION BY collection ORDER BY h, image_id) - 1 AS r,
              count(*) OVER (PARTITION BY collection) AS n
       FROM (SELECT image_id, collection, {_hash_sql('42:split:', 'image_id')} AS h FROM g WHERE split = 'train')),
sp AS (SELECT image_id, collection, CASE WHEN r < n - n // 12 THEN 'train' ELSE 'validation' END AS split2 FROM tr),
bt AS (SELECT image_id, CAST((row_number() OVER (PARTITION BY collection ORDER BY h, image_id) - 1) // 2048 AS INTEGER)
              AS batch_id
       FROM (SELECT image_id, collection, {_hash_sql('42:batch:1:', 'image_id')} AS h FROM sp WHERE split2 = 'train'))
SELECT g.image_id, g.collection, coalesce(sp.split2, g.split) AS split, bt.batch_id, g.label,
  list_transform(range({_CH} * height * width), lambda i: (
    {_BYTE.format(k="(i % (height * width)) * n_channels + i // (height * width)")} / 255.0
    - (CASE WHEN g.collection = 'digits' THEN 0.1307 ELSE [0.4915, 0.4823, 0.4468][i // (height * width) + 1] END))
    / (CASE WHEN g.collection = 'digits' THEN 0.3081 ELSE [0.2470, 0.2435, 0.2616][i // (height * width) + 1] END))
    AS features
FROM g LEFT JOIN sp USING (image_id) LEFT JOIN bt USING (image_id)
"""


def digits_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (label, predicted) for the current dense digit model over all
    labelled test digits: the full confusion matrix, zero cells included."""
    layers = load_latest_model(spark, root, "digits_fcn")
    s = score_images(spark, _test_digits(spark, root), layers, ["image_id", "label"])
    counts = s.groupBy("label", argmax(F.col("scores")).cast("bigint").alias("predicted")).agg(
        F.count(F.lit(1)).alias("images"))
    cells = spark.range(10).select(F.col("id").alias("label")).crossJoin(
        spark.range(10).select(F.col("id").alias("predicted")))
    return (cells.join(counts, ["label", "predicted"], "left")
            .select("label", "predicted", F.coalesce("images", F.lit(0)).cast("bigint").alias("images")))


def _digit_inputs_sql(labelled: bool) -> str:
    cond = " AND label IS NOT NULL" if labelled else ""
    return (f"SELECT image_id AS id, i, ({_BYTE.format(k='i')} / 255.0 - 0.1307) / 0.3081 AS v "
            f"FROM (SELECT *, unnest(range(784)) AS i FROM images WHERE collection = 'digits' AND split = 'test' "
            f"AND {_GOOD}{cond})")


def _fcn_scores(labelled: bool) -> str:
    from tessera.plans.dense_sql import dense_scores_sql
    return dense_scores_sql("digits_fcn", 3, _digit_inputs_sql(labelled))


def _sql_builders():
    from tessera.plans.dense_sql import argmax_sql
    scores_l = _fcn_scores(True)
    test = (f"SELECT count(*) AS rows, coalesce(sum(CASE WHEN p.predicted = i.label THEN 1 ELSE 0 END), 0) AS correct,"
            f" CASE WHEN count(*) > 0 THEN 100.0 * sum(CASE WHEN p.predicted = i.label THEN 1 ELSE 0 END) / count(*) END"
            f" AS accuracy FROM ({argmax_sql(scores_l)}) p JOIN images i ON i.image_id = p.id")
    scores_all = _fcn_scores(False)
    probs = (f"SELECT id AS image_id, list(e / t ORDER BY o) AS probs FROM (SELECT id, o, e, "
             f"sum(e) OVER (PARTITION BY id) AS t FROM (SELECT id, o, exp(z - max(z) OVER (PARTITION BY id)) AS e "
             f"FROM ({scores_all}))) GROUP BY id")
    loss = (f"SELECT count(*) AS rows, avg(lse - zl) AS loss FROM (SELECT id, max(m) + ln(sum(exp(z - m))) AS lse, "
            f"max(CASE WHEN o = label THEN z END) AS zl FROM (SELECT s.id, s.o, s.z, i.label, "
            f"max(s.z) OVER (PARTITION BY s.id) AS m FROM ({scores_l}) s JOIN images i ON i.image_id = s.id) "
            f"GROUP BY id)")
    return test, probs, loss


IMAGE_CLASSIFIER_TEST_SQL, CLASS_PROBABILITIES_SQL, CLASSIFICATION_LOSS_SQL = _sql_builders()


_CNN_CUR = ("(SELECT w.* FROM model_weights w JOIN (SELECT model_key, max({'s': saved_at, 'r': run_id}) AS v "
            "FROM model_weights GROUP BY model_key) c ON w.model_key = c.model_key AND w.saved_at = c.v.s "
            "AND w.run_id = c.v.r WHERE w.model_key = 'digits_cnn' AND w.layer = 0)")

_CONV_CTES = f"""
px AS (SELECT image_id AS id, k // 28 AS y, k % 28 AS x, ({_BYTE.format(k='k')} / 255.0 - 0.1307) / 0.3081 AS v
       FROM (SELECT *, unnest(range(784)) AS k FROM images WHERE collection = 'digits' AND {_GOOD})),
w AS (SELECT pos // 25 AS o, (pos % 25) // 5 AS u, pos % 5 AS q, v AS w
      FROM (SELECT unnest(data) AS v, unnest(range(len(data))) AS pos FROM {_CNN_CUR} WHERE param = 'weight')),
b AS (SELECT o, v AS b FROM (SELECT unnest(data) AS v, unnest(range(len(data))) AS o FROM {_CNN_CUR}
      WHERE param = 'bias')),
conv AS (SELECT px.id, w.o, px.y - w.u AS i, px.x - w.q AS j, sum(px.v * w.w) + any_value(b.b) AS z
         FROM px JOIN w ON px.y - w.u BETWEEN 0 AND 23 AND px.x - w.q BETWEEN 0 AND 23 JOIN b ON b.o = w.o
         GROUP BY px.id, w.o, px.y - w.u, px.x - w.q),
act AS (SELECT id, o, i, j, z, greatest(z, 0) AS a FROM conv)"""

CONV_FEATURE_MAPS_SQL = f"""
WITH {_CONV_CTES}
SELECT id AS image_id, [6, 24, 24] AS shape, list(z ORDER BY o, i, j) AS values FROM conv GROUP BY id
"""

POOLED_FEATURE_MAPS_SQL = f"""
WITH {_CONV_CTES},
p AS (SELECT id, o, i // 2 AS pi, j // 2 AS pj, max(a) AS m FROM act GROUP BY id, o, i // 2, j // 2),
pl AS (SELECT id, list(m ORDER BY o, pi, pj) AS pooled FROM p GROUP BY id),
cm AS (SELECT id, list(m ORDER BY o) AS channel_means FROM (SELECT id, o, avg(a) AS m FROM act GROUP BY id, o)
       GROUP BY id)
SELECT pl.id AS image_id, pooled, channel_means FROM pl JOIN cm USING (id)
"""

LAYER_NORM_FEATURES_SQL = f"""
WITH {_CONV_CTES},
s AS (SELECT id, avg(z) AS m, var_pop(z) AS vv FROM conv GROUP BY id)
SELECT conv.id AS image_id, list((z - m) / sqrt(vv + 1e-5) ORDER BY o, i, j) AS values
FROM conv JOIN s USING (id) GROUP BY conv.id
"""

BATCH_NORM_FEATURES_SQL = f"""
WITH {_CONV_CTES},
s AS (SELECT o, avg(z) AS m, var_pop(z) AS vv FROM conv GROUP BY o)
SELECT conv.id AS image_id, list((z - m) / sqrt(vv + 1e-5) ORDER BY conv.o, i, j) AS values
FROM conv JOIN s ON s.o = conv.o GROUP BY conv.id
"""

LOCAL_RESPONSE_NORM_SQL = f"""
WITH {_CONV_CTES},
n AS (SELECT x.id, x.o, x.i, x.j, any_value(x.a) AS a, sum(y.a * y.a) AS s
      FROM act x JOIN act y ON y.id = x.id AND y.i = x.i AND y.j = x.j AND y.o BETWEEN x.o - 1 AND x.o + 1
      GROUP BY x.id, x.o, x.i, x.j)
SELECT id AS image_id, list(a / pow(2.0 + 1e-4 / 3 * s, 0.75) ORDER BY o, i, j) AS values FROM n GROUP BY id
"""

ROW_MATMUL_SQL = f"""
WITH m AS (SELECT image_id AS id, k // 28 AS r, k % 28 AS c, {_BYTE.format(k='k')} / 255.0 AS v
           FROM (SELECT *, unnest(range(784)) AS k FROM images WHERE collection = 'digits' AND {_GOOD})),
g AS (SELECT a.id, a.r AS i, b.r AS j, sum(a.v * b.v) AS v FROM m a JOIN m b ON a.id = b.id AND a.c = b.c
      GROUP BY a.id, a.r, b.r)
SELECT id AS image_id, list(v ORDER BY i, j) AS values FROM g GROUP BY id
"""


def _cnn_layer(layer: int) -> str:
    return _CNN_CUR.replace("w.layer = 0", f"w.layer = {layer}")


def _digits_cnn_sql() -> str:
    from tessera.plans.dense_sql import argmax_sql
    ctes = f"""{_CONV_CTES},
p1 AS (SELECT id, o AS c, i // 2 AS y, j // 2 AS x, max(a) AS v FROM act GROUP BY id, o, i // 2, j // 2),
w2 AS (SELECT pos // 150 AS o, (pos % 150) // 25 AS c, (pos % 25) // 5 AS u, pos % 5 AS q, v AS w
       FROM (SELECT unnest(data) AS v, unnest(range(len(data))) AS pos FROM {_cnn_layer(2)} WHERE param = 'weight')),
b2 AS (SELECT o, v AS b FROM (SELECT unnest(data) AS v, unnest(range(len(data))) AS o FROM {_cnn_layer(2)}
       WHERE param = 'bias')),
c2 AS (SELECT p1.id, w2.o, p1.y - w2.u AS i, p1.x - w2.q AS j,
              greatest(sum(p1.v * w2.w) + any_value(b2.b), 0) AS a
       FROM p1 JOIN w2 ON w2.c = p1.c AND p1.y - w2.u BETWEEN 0 AND 7 AND p1.x - w2.q BETWEEN 0 AND 7
       JOIN b2 ON b2.o = w2.o GROUP BY p1.id, w2.o, p1.y - w2.u, p1.x - w2.q),
h0 AS (SELECT id, o * 16 + (i // 2) * 4 + (j // 2) AS i, max(a) AS v FROM c2 GROUP BY id, o, i // 2, j // 2),
dl AS (SELECT layer, activation, pos // shape[2] AS o, pos % shape[2] AS i, v FROM
       (SELECT w.layer, w.activation, w.shape, unnest(w.data) AS v, unnest(range(len(w.data))) AS pos
        FROM {_CNN_CUR.replace("AND w.layer = 0", "AND w.kind = 'dense'")} w WHERE w.param = 'weight')),
db AS (SELECT layer, o, v FROM (SELECT w.layer, unnest(w.data) AS v, unnest(range(len(w.data))) AS o
        FROM {_CNN_CUR.replace("AND w.layer = 0", "AND w.kind = 'dense'")} w WHERE w.param = 'bias')),
h1 AS (SELECT x.id, dl.o AS i, greatest(sum(x.v * dl.v) + any_value(db.v), 0) AS v FROM h0 x
       JOIN dl ON dl.layer = 5 AND dl.i = x.i JOIN db ON db.layer = 5 AND db.o = dl.o GROUP BY x.id, dl.o),
h2 AS (SELECT x.id, dl.o AS o, sum(x.v * dl.v) + any_value(db.v) AS z FROM h1 x
       JOIN dl ON dl.layer = 6 AND dl.i = x.i JOIN db ON db.layer = 6 AND db.o = dl.o GROUP BY x.id, dl.o)"""
    return (f"WITH {ctes}\nSELECT s.image_id, s.scores, p.predicted FROM "
            f"(SELECT id AS image_id, list(z ORDER BY o) AS scores FROM h2 GROUP BY id) s "
            f"JOIN ({argmax_sql('SELECT id, o, z FROM h2')}) p ON p.id = s.image_id")


DIGITS_CNN_SCORING_SQL = _digits_cnn_sql()


def _resize_sql(size: int = 256) -> str:
    n = size * size

    def px(a, b):
        return f"('0x' || substr(hx, 2 * ((({a}) * w + ({b})) * nc + c) + 1, 2))::INTEGER / 255.0"

    return f"""
WITH p AS (SELECT image_id, height AS h, width AS w, n_channels AS nc, hex(data) AS hx FROM images
           WHERE collection = 'photos' AND {_GOOD}),
o AS (SELECT image_id, h, w, nc, hx, k // {n} AS c, (k % {n}) // {size} AS y, k % {size} AS x
      FROM p, range(3 * {n}) t(k)),
g AS (SELECT *, least(greatest((y + 0.5) * h / {size}.0 - 0.5, 0), h - 1) AS u,
             least(greatest((x + 0.5) * w / {size}.0 - 0.5, 0), w - 1) AS vv FROM o),
q AS (SELECT *, CAST(floor(u) AS INTEGER) AS u0, least(CAST(floor(u) AS INTEGER) + 1, h - 1) AS u1, u - floor(u) AS fu,
             CAST(floor(vv) AS INTEGER) AS v0, least(CAST(floor(vv) AS INTEGER) + 1, w - 1) AS v1, vv - floor(vv) AS fv
      FROM g)
SELECT image_id, [3, {size}, {size}] AS shape, list(CAST(val AS FLOAT) ORDER BY c, y, x) AS values FROM (
  SELECT image_id, c, y, x,
    (1 - fu) * (1 - fv) * {px('u0', 'v0')} + (1 - fu) * fv * {px('u0', 'v1')}
    + fu * (1 - fv) * {px('u1', 'v0')} + fu * fv * {px('u1', 'v1')} AS val FROM q)
GROUP BY image_id
"""


IMAGE_RESIZE_SQL = _resize_sql()


def _confusion_sql() -> str:
    from tessera.plans.dense_sql import argmax_sql
    return (f"WITH p AS (SELECT i.label, CAST(a.predicted AS BIGINT) AS predicted FROM ({argmax_sql(_fcn_scores(True))}) a "
            f"JOIN images i ON i.image_id = a.id), "
            f"c AS (SELECT l.label, q.predicted FROM (SELECT unnest(range(10)) AS label) l, "
            f"(SELECT unnest(range(10)) AS predicted) q) "
            f"SELECT c.label, c.predicted, count(p.label) AS images FROM c LEFT JOIN p "
            f"ON p.label = c.label AND p.predicted = c.predicted GROUP BY c.label, c.predicted")


DIGITS_CONFUSION_MATRIX_SQL = _confusion_sql()
