"""Image operators: validation, decoding to channel-first tensors, per-channel
statistics and batched NumPy kernels over tensor columns.

Decoding and kernels run in ``mapInPandas``: Spark hands each task Arrow
batches of rows; inside a batch, images of one shape are stacked and processed
as one array.  Only the columns a kernel needs are selected before the map, as
the map is opaque to column pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.kernels import decode_pixels

# Fixed normalisation constants per collection: per-channel means and standard
# deviations of the digit and colour training sets.
CHANNEL_MEAN = {"digits": [0.1307], "colour": [0.4915, 0.4823, 0.4468]}
CHANNEL_STD = {"digits": [0.3081], "colour": [0.2470, 0.2435, 0.2616]}


def image_status(df: DataFrame) -> DataFrame:
    """Add ``status`` ('good'/'bad') and ``reason`` ('undecodable',
    'size_mismatch' or NULL) from the declared size and the byte length."""
    undecodable = (F.col("height") <= 0) | (F.col("width") <= 0) | (F.col("n_channels") <= 0)
    mismatch = F.length("data") != F.col("height") * F.col("width") * F.col("n_channels")
    reason = F.when(undecodable, "undecodable").when(mismatch, "size_mismatch")
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("bad")))


def good_condition() -> Column:
    return ((F.col("height") > 0) & (F.col("width") > 0) & (F.col("n_channels") > 0)
            & (F.length("data") == F.col("height") * F.col("width") * F.col("n_channels")))


def good_images(df: DataFrame) -> DataFrame:
    return df.where(good_condition())


def tensor_channels(n_channels: Column) -> Column:
    """Channels after dropping alpha: 4 becomes 3."""
    return F.when(n_channels == 4, 3).otherwise(n_channels)


#: Images that are decoded and worked on at a time, which bounds a task's memory.
IMAGE_BLOCK = 64


def map_image_groups(df: DataFrame, keep: Sequence[str], schema: str,
                     fn: Callable[[np.ndarray, pd.DataFrame], dict], dtype=np.float64) -> DataFrame:
    """Decode images and call ``fn(x, rows)`` on same-shaped stacks ``x [N, C, H, W]``
    of at most ``IMAGE_BLOCK`` images; ``fn`` returns the output
    columns (lists of length N) besides the kept ones."""
    needed = list(dict.fromkeys([*keep, "height", "width", "n_channels", "data"]))
    keep = list(keep)

    def run(batches):
        for pdf in batches:
            for _, grp in pdf.groupby(["height", "width", "n_channels"], sort=False):
                for at in range(0, len(grp), IMAGE_BLOCK):
                    rows = grp.iloc[at:at + IMAGE_BLOCK]
                    x = np.stack([decode_pixels(d, h, w, c, dtype) for d, h, w, c in
                                  zip(rows["data"], rows["height"], rows["width"], rows["n_channels"])])
                    out = rows[keep].reset_index(drop=True)
                    for k, v in fn(x, rows).items():
                        out[k] = list(v) if not isinstance(v, pd.Series) else v.reset_index(drop=True)
                    yield out

    return df.select(*needed).mapInPandas(run, schema)


def decode_tensors(df: DataFrame, keep: Sequence[str] = ("image_id",)) -> DataFrame:
    """Good images to ``shape [C, H, W]`` and row-major float ``values`` in 0..1."""
    keep = list(keep)
    fields = {"image_id": "bigint", "collection": "string", "split": "string", "label": "bigint",
              "path": "string"}
    schema = ", ".join([f"{k} {fields[k]}" for k in keep] + ["shape array<int>", "values array<float>"])

    def fn(x, grp):
        n, c, h, w = x.shape
        return {"shape": [[c, h, w]] * n, "values": [v.ravel() for v in x]}

    return map_image_groups(good_images(df), keep, schema, fn, dtype=np.float32)


def channel_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by`` group and channel: pixel count, mean and sample deviation over
    every pixel of every image.  Each image contributes (n, mean, M2) per
    channel; the groups merge them exactly (Chan et al.) in one aggregate."""
    keep = list(by)
    fields = {"collection": "string", "split": "string", "label": "bigint"}
    schema = ", ".join([f"{k} {fields[k]}" for k in keep]
                       + ["channel array<int>", "n array<bigint>", "mean array<double>", "m2 array<double>"])

    def fn(x, grp):
        n, c, h, w = x.shape
        flat = x.reshape(n, c, h * w).astype(np.float64)
        mean = flat.mean(axis=2)
        m2 = ((flat - mean[:, :, None]) ** 2).sum(axis=2)
        return {"channel": [list(range(c))] * n, "n": [[h * w] * c] * n,
                "mean": list(mean), "m2": list(m2)}

    per_image = map_image_groups(good_images(df), keep, schema, fn)
    exploded = per_image.select(*keep, F.explode(F.arrays_zip("channel", "n", "mean", "m2")).alias("z"))
    e = exploded.select(*keep, "z.channel", "z.n", "z.mean", "z.m2")
    agg = e.groupBy(*keep, "channel").agg(
        F.sum("n").alias("pixels"),
        F.sum(F.col("n") * F.col("mean")).alias("_s"),
        F.sum("m2").alias("_m2"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("_ss"))
    mean = F.col("_s") / F.col("pixels")
    m2 = F.col("_m2") + F.col("_ss") - F.col("pixels") * mean * mean
    return agg.select(*keep, F.col("channel").cast("int").alias("channel"), "pixels",
                      mean.alias("mean"),
                      F.when(F.col("pixels") > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (F.col("pixels") - 1)))
                      .alias("std"))


def normalized_features(x: np.ndarray, collection: str) -> np.ndarray:
    """Flattened channel-first values, each ``(v - mean[c]) / std[c]``."""
    mean = np.asarray(CHANNEL_MEAN[collection])[None, :, None, None]
    std = np.asarray(CHANNEL_STD[collection])[None, :, None, None]
    return ((x.astype(np.float64) - mean) / std).reshape(x.shape[0], -1)
