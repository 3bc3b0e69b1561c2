"""Copies among the catalogued images, which would make a test accuracy look better than it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.media import good_images, tensor_channels
from tessera.plans.images import IMAGE_TENSORS_SQL
from tessera.session import shared_dir
from tessera.sources.tables import read_table


def repeated_images(images: DataFrame) -> DataFrame:
    """``(image_id, first_id, copies, leaked, labels_differ)`` of every good image that its collection holds more than once.

    Images are equal if their tensors are, so alpha doesn't count.  Pixels are read once and
    only their digests are shuffled; missing labels contradict nothing.
    """
    shared_dir(images.sparkSession)
    pixels = F.hex("data")
    opaque = F.when(F.col("n_channels") == 4, F.regexp_replace(pixels, "(.{6})..", "$1")).otherwise(pixels)
    tensor = ["collection", "channels", "height", "width", "digest"]
    digests = good_images(images).select("image_id", "split", "label", "collection", tensor_channels(F.col("n_channels")).alias("channels"),
                                         "height", "width", F.sha2(opaque, 256).alias("digest")).checkpoint()
    groups = digests.groupBy(*tensor).agg(
        F.min("image_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), (F.min("split") != F.max("split")).alias("leaked"),
        F.coalesce(F.min("label") != F.max("label"), F.lit(False)).alias("labels_differ")).where("copies > 1")
    return digests.join(groups, tensor).select("image_id", "first_id", "copies", "leaked", "labels_differ")


def image_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Images stored more than once, and whether copies are in several splits or labelled differently."""
    return repeated_images(read_table(spark, root, "images"))


IMAGE_SPLIT_LEAKAGE_SQL = f"""
WITH t AS (SELECT * FROM ({IMAGE_TENSORS_SQL}) JOIN (SELECT image_id, collection, split, label FROM images) USING (image_id)),
g AS (SELECT collection, shape, values, min(image_id) AS first_id, count(*) AS copies, count(DISTINCT split) > 1 AS leaked,
        count(DISTINCT label) > 1 AS labels_differ FROM t GROUP BY ALL HAVING count(*) > 1)
SELECT image_id, first_id, copies, leaked, labels_differ FROM t JOIN g USING (collection, shape, values)
"""
