"""Whole clips and scan volumes as one tensor per row.

Frames and slices arrive one per row, in any order.  One shuffle brings those of a clip or
volume together, and each group, whose size is that of the tensor it gives, is put in
order and joined as arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table

CLIP_SCHEMA = "clip_id bigint, t_min int, t_max int, frames int, missing array<int>, shape array<int>, values array<float>"
VOLUME_SCHEMA = "volume_id bigint, shape array<int>, values array<double>"
DEPTH = 32


def stack_frames(frames: DataFrame) -> DataFrame:
    """One ``[3, frames, width, height]`` tensor per clip, frames in time order, values 0..255.

    Repeated rows count once.  Frames without pixels, or with another number of bytes than
    their size needs, are listed as missing.  A clip whose good frames differ in size, or
    that has none, gets no tensor.
    """
    def stack(clip: pd.DataFrame) -> pd.DataFrame:
        clip = clip.drop_duplicates().sort_values(["t", "data"])
        size = clip["data"].map(len, na_action="ignore")
        good = clip[(clip["height"] > 0) & (clip["width"] > 0) & (size == clip["height"] * clip["width"] * 3)]
        first, last = clip["t"].min(), clip["t"].max()
        shape = values = None
        if len(good) and not len(good[["height", "width"]].drop_duplicates()) > 1:
            height, width = int(good["height"].iloc[0]), int(good["width"].iloc[0])
            pixels = np.frombuffer(b"".join(good["data"]), np.uint8).reshape(-1, height, width, 3)
            shape, values = [3, len(good), width, height], pixels.transpose(3, 0, 2, 1).astype(np.float32).ravel()
        missing = np.setdiff1d(np.arange(first, last + 1), good["t"])
        return pd.DataFrame([[clip["clip_id"].iloc[0], first, last, len(good), missing, shape, values]],
                            columns=["clip_id", "t_min", "t_max", "frames", "missing", "shape", "values"])

    return frames.select("clip_id", "t", "height", "width", "data").groupBy("clip_id").applyInPandas(stack, CLIP_SCHEMA)


def slice_weights(z: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ``depth`` even steps from the first to the last of the ascending ``z``: the rows
    of the nearest slices before and after, and the share of the latter.

    Positions are kept as whole multiples of ``1 / (depth - 1)``, so a slice that stands
    exactly at one is taken as it is.
    """
    steps = depth - 1
    at = np.arange(depth) * (z[-1] - z[0])
    stands = (z - z[0]) * steps
    low, high = np.searchsorted(stands, at, "right") - 1, np.searchsorted(stands, at, "left")
    return low, high, (at - stands[low]) / np.maximum(stands[high] - stands[low], 1)


def _whole_volumes(slices: DataFrame, schema: str, make: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One tensor per volume, from its present ``z`` in ascending order and their slices ``[n, rows, cols]``.

    Repeated rows count once.  A volume whose slices differ in size, or hold another number
    of elements than their size needs, gets no tensor.
    """
    def run(volume: pd.DataFrame) -> pd.DataFrame:
        volume = volume.sort_values("z").drop_duplicates("z")
        rows, cols = int(volume["n_rows"].iloc[0]), int(volume["n_cols"].iloc[0])
        even = rows > 0 < cols and (volume["n_rows"] == rows).all() and (volume["n_cols"] == cols).all() and (volume["hu"].map(len) == rows * cols).all()
        made = make(volume["z"].to_numpy().astype(np.int64), np.stack(volume["hu"]).reshape(-1, rows, cols)) if even else None
        return pd.DataFrame([[volume["volume_id"].iloc[0], None if made is None else list(made.shape), None if made is None else made.ravel()]],
                            columns=["volume_id", "shape", "values"])

    return slices.select("volume_id", "z", "n_rows", "n_cols", "hu").groupBy("volume_id").applyInPandas(run, schema)


def resample_slices(slices: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Every volume as ``depth`` slices at even distances, interpolated between the nearest present ones; missing slices are bridged."""
    if depth < 2:
        raise ValueError("depth must be at least 2")

    def resample(z: np.ndarray, hu: np.ndarray) -> np.ndarray:
        low, high, share = slice_weights(z, depth)
        hu = hu.astype(np.float64)
        return hu[low] + share[:, None, None] * (hu[high] - hu[low])

    return _whole_volumes(slices, VOLUME_SCHEMA, resample)


def project_slices(slices: DataFrame) -> DataFrame:
    """The largest values of every volume along its rows and along its columns, side by side: ``[slices, cols + rows]``."""
    return _whole_volumes(slices, "volume_id bigint, shape array<int>, values array<smallint>",
                          lambda z, hu: np.concatenate([hu.max(axis=1), hu.max(axis=2)], axis=1))


def video_frame_stacking(spark: SparkSession, root: str) -> DataFrame:
    """Each clip's frames as one channel-first tensor, and the frames missing from it."""
    return stack_frames(read_table(spark, root, "video_frames"))


def scan_resample(spark: SparkSession, root: str) -> DataFrame:
    """Every scan volume with the same number of slices, for models with a fixed input depth."""
    return resample_slices(read_table(spark, root, "scan_slices"))


def scan_projections(spark: SparkSession, root: str) -> DataFrame:
    """Front and side maximum-intensity projections of every scan, for quick review and two-dimensional models."""
    return project_slices(read_table(spark, root, "scan_slices"))


VIDEO_FRAME_STACKING_SQL = """
WITH f AS (SELECT DISTINCT *, height > 0 AND width > 0 AND octet_length(data) = height * width * 3 AS good FROM video_frames),
v AS (SELECT clip_id, min(t) AS t_min, max(t) AS t_max, CAST(count(*) FILTER (good) AS INTEGER) AS frames, list(t) FILTER (good) AS ts,
        count(DISTINCT (height, width)) FILTER (good) AS sizes, any_value(height) FILTER (good) AS h, any_value(width) FILTER (good) AS w FROM f GROUP BY clip_id),
p AS (SELECT clip_id, c, flatten(list(list_transform(range(width * height), lambda i:
        CAST(('0x' || substr(hex(data), 2 * ((i % height * width + i // height) * 3 + c) + 1, 2))::INTEGER AS FLOAT)) ORDER BY t)) AS part
      FROM f, range(3) r(c) WHERE good GROUP BY clip_id, c)
SELECT clip_id, t_min, t_max, frames, list_filter(range(t_min, t_max + 1), lambda q: NOT list_contains(coalesce(ts, []), q)) AS missing,
  CASE WHEN sizes = 1 THEN [3, frames, w, h] END AS shape,
  CASE WHEN sizes = 1 THEN (SELECT flatten(list(part ORDER BY c)) FROM p WHERE p.clip_id = v.clip_id) END AS values
FROM v
"""

SCAN_RESAMPLE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (volume_id, z) * FROM scan_slices),
v AS (SELECT volume_id, min(z) AS z0, max(z) AS z1, min(n_rows) AS r, min(n_cols) AS c,
        min(n_rows) = max(n_rows) AND min(n_cols) = max(n_cols) AND bool_and(len(hu) = n_rows * n_cols) AS even FROM s GROUP BY volume_id),
k AS (SELECT v.*, k, k * (z1 - z0) AS p FROM v, range({DEPTH}) t(k) WHERE even),
n AS (SELECT k.volume_id, k, p, z0, max(z) FILTER ((z - z0) * {DEPTH - 1} <= p) AS lo, min(z) FILTER ((z - z0) * {DEPTH - 1} >= p) AS hi
      FROM k JOIN s ON s.volume_id = k.volume_id GROUP BY ALL),
o AS (SELECT n.volume_id, k, list_transform(range(len(a.hu)), lambda i: a.hu[i + 1] + CASE WHEN lo = hi THEN 0 ELSE
        (p - (lo - z0) * {DEPTH - 1}) / ((hi - lo) * {DEPTH - 1.0}) * (b.hu[i + 1] - a.hu[i + 1]) END) AS part
      FROM n JOIN s a ON a.volume_id = n.volume_id AND a.z = lo JOIN s b ON b.volume_id = n.volume_id AND b.z = hi)
SELECT volume_id, CASE WHEN even THEN [{DEPTH}, r, c] END AS shape, values
FROM v LEFT JOIN (SELECT volume_id, flatten(list(part ORDER BY k)) AS values FROM o GROUP BY volume_id) USING (volume_id)
"""

SCAN_PROJECTIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (volume_id, z) * FROM scan_slices),
v AS (SELECT volume_id, count(*) AS d, min(n_rows) AS r, min(n_cols) AS c, min(n_rows) > 0 AND min(n_cols) > 0 AND min(n_rows) = max(n_rows)
        AND min(n_cols) = max(n_cols) AND bool_and(len(hu) = n_rows * n_cols) AS even FROM s GROUP BY volume_id),
p AS (SELECT volume_id, z, list_concat(
        list_transform(range(n_cols), lambda x: list_max(list_transform(range(n_rows), lambda y: hu[y * n_cols + x + 1]))),
        list_transform(range(n_rows), lambda y: list_max(hu[y * n_cols + 1 : (y + 1) * n_cols]))) AS part FROM s)
SELECT volume_id, CASE WHEN even THEN [d, c + r] END AS shape, CASE WHEN even THEN values END AS values
FROM v JOIN (SELECT volume_id, flatten(list(part ORDER BY z)) AS values FROM p GROUP BY volume_id) USING (volume_id)
"""
