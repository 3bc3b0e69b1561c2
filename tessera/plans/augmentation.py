"""Training images that are cropped and flipped anew in every epoch.

Each draw is a hash of the seed, the epoch and the image's id, so a repeated run, a lost
executor or another partitioning gives the same images.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.random import integers
from tessera.operators.media import good_images, map_image_groups
from tessera.sources.tables import read_table

#: Zero pixels on every side before an image is cropped to its own size.
MARGIN = 4
SEED = 42
EPOCHS = 2


def crop_and_flip(x: np.ndarray, top: np.ndarray, left: np.ndarray, flipped: np.ndarray) -> np.ndarray:
    """The window at ``(top, left)`` of each padded image of a stack ``[N, C, H, W]``, mirrored where ``flipped``."""
    height, width = x.shape[2:]
    padded = np.pad(x, ((0, 0), (0, 0), (MARGIN, MARGIN), (MARGIN, MARGIN)))
    column = np.arange(width)
    columns = left[:, None] + np.where(flipped[:, None], column[::-1], column)
    rows = top[:, None] + np.arange(height)
    return padded[np.arange(len(x))[:, None, None, None], np.arange(x.shape[1])[:, None, None], rows[:, None, :, None], columns[:, None, None, :]]


def augmented(images: DataFrame, epochs: int = EPOCHS, seed=SEED) -> DataFrame:
    """Every good image once per epoch from 1 on, with its draws."""
    def draw(high: int, name: str):
        return integers(seed, 0, high, F.col("epoch"), name, F.col("image_id")).cast("int").alias(name)

    dealt = good_images(images).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    drawn = dealt.select("*", draw(2 * MARGIN + 1, "top"), draw(2 * MARGIN + 1, "left"), (draw(2, "flipped") == 1).alias("flipped"))

    def fn(x, rows):
        cut = crop_and_flip(x, rows["top"].to_numpy(), rows["left"].to_numpy(), rows["flipped"].to_numpy())
        return {"shape": [list(x.shape[1:])] * len(x), "values": list(cut.reshape(len(x), -1))}

    schema = "image_id bigint, epoch int, label bigint, top int, left int, flipped boolean, shape array<int>, values array<float>"
    return map_image_groups(drawn, ["image_id", "epoch", "label", "top", "left", "flipped"], schema, fn, dtype=np.float32)


def image_augmentation(spark: SparkSession, root: str, epochs: int = EPOCHS, seed=SEED) -> DataFrame:
    """The colour classifier's training images, augmented."""
    return augmented(read_table(spark, root, "images").where("collection = 'colour' and split = 'train' and label is not null"), epochs, seed)


def _draw_sql(high: int, name: str) -> str:
    return f"CAST(floor(('0x' || substr(md5('{SEED}:' || epoch || ':{name}:' || image_id), 1, 8))::BIGINT / 4294967296.0 * {high}) AS INTEGER)"


IMAGE_AUGMENTATION_SQL = f"""
WITH d AS (SELECT *, {_draw_sql(9, "top")} AS top, {_draw_sql(9, "left")} AS "left", {_draw_sql(2, "flipped")} = 1 AS flipped,
             CASE WHEN n_channels = 4 THEN 3 ELSE n_channels END AS c, hex(data) AS bytes
           FROM images, range(1, {EPOCHS + 1}) e(epoch)
           WHERE collection = 'colour' AND split = 'train' AND label IS NOT NULL
             AND height > 0 AND width > 0 AND n_channels > 0 AND octet_length(data) = height * width * n_channels)
SELECT image_id, CAST(epoch AS INTEGER) AS epoch, label, top, "left", flipped, [c, height, width] AS shape,
  list_transform(list_transform(range(c * height * width), lambda i: {{'c': i // (height * width), 'y': i % (height * width) // width + top - {MARGIN},
      'x': CASE WHEN flipped THEN width - 1 - i % width ELSE i % width END + "left" - {MARGIN}}}),
    lambda q: CASE WHEN q.y BETWEEN 0 AND height - 1 AND q.x BETWEEN 0 AND width - 1
      THEN CAST(('0x' || substr(bytes, 2 * ((q.y * width + q.x) * n_channels + q.c) + 1, 2))::INTEGER / 255.0 AS FLOAT) ELSE 0 END) AS values
FROM d
"""
