"""File sources: delimited text with declared schemas, image folders and WAV folders.

* CSV is always read with a declared schema (never inferred).  Malformed lines
  (wrong field count, a non-numeric value) are kept aside with their file and
  text instead of failing the read.
* Image folders use Spark's image data source, which decodes PNG/JPEG in the
  executors and flags undecodable files with -1 sizes; pixels come back BGR(A)
  and are turned to RGB(A) here.
* WAV folders are listed with the binary-file source and parsed with the
  standard ``wave`` module inside tasks; unreadable files are reported.
"""

from __future__ import annotations

import io
import os
import wave

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   multiline: bool = False, converters: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read delimited files with a header and a declared schema.

    Returns ``(rows, rejects)``: rows parsed cleanly, and rejected lines with
    their ``file`` and ``line`` text.  An empty unquoted field reads as NULL;
    quotes are doubled inside quoted fields.  ``converters`` maps a column to a
    function of its Column (for example a date text to its day of month),
    applied JVM-side after parsing.
    """
    full_schema = f"{schema}, {CORRUPT} string"
    df = (spark.read.schema(full_schema).option("header", True).option("sep", sep)
          .option("quote", '"').option("escape", '"').option("multiLine", multiline)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .option("enforceSchema", False)
          .csv(path)
          .withColumn("_file", F.col("_metadata.file_path")))
    df = df.persist()
    rows = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "_file")
    for col, fn in (converters or {}).items():
        rows = rows.withColumn(col, fn(F.col(col)))
    rejects = df.where(F.col(CORRUPT).isNotNull()).select(F.col("_file").alias("file"),
                                                          F.col(CORRUPT).alias("line"))
    return rows, rejects


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write delimited files with a header; fields holding the separator, a
    quote or a line break are quoted with inner quotes doubled; NULL is an
    empty unquoted field."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


IMAGE_FILE_SCHEMA = "path string, label bigint, height int, width int, n_channels int, data binary"


def read_image_folder(spark: SparkSession, root: str, extension: str = "png") -> DataFrame:
    """One row per image file under ``root``: the path relative to ``root``, the
    label from the class folder name (NULL for a non-numeric name such as
    'unlabelled'), the size and RGB(A) bytes row-major H x W x C.
    Undecodable files stay as rows with -1 sizes and empty data."""
    local = "://" not in root and not root.startswith("file:")
    base = os.path.abspath(root) if local else root.rstrip("/")
    raw = (spark.read.format("image").option("dropInvalid", False)
           .option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{extension}")
           .load(root))
    img = raw.select(F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                     F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
                     F.col("image.data").alias("data"))

    def to_rgb(batches):
        for pdf in batches:
            out = []
            for d, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["n_channels"]):
                if h > 0 and c >= 3:
                    a = np.frombuffer(d, np.uint8).reshape(h, w, c).copy()
                    a[:, :, [0, 2]] = a[:, :, [2, 0]]
                    out.append(a.tobytes())
                else:
                    out.append(d)
            pdf = pdf.copy()
            pdf["data"] = out
            yield pdf

    rgb = img.mapInPandas(to_rgb, "origin string, height int, width int, n_channels int, data binary")
    origin = F.regexp_replace(F.col("origin"), "^file:/+", "/") if local else F.col("origin")
    rel = F.regexp_replace(origin, "^" + _regex_escape(base.rstrip("/")) + "/", "")
    folder = F.element_at(F.split(rel, "/"), -2)
    label = F.when(folder.rlike("^[0-9]+$"), folder.cast("bigint"))
    return rgb.select(rel.alias("path"), label.alias("label"), "height", "width", "n_channels", "data")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


WAV_SCHEMA = "clip_id bigint, channel int, rate int, n_samples int, samples array<float>"


def _parse_wav(content: bytes):
    with wave.open(io.BytesIO(content), "rb") as f:
        if f.getsampwidth() != 2:
            raise ValueError("only 16-bit PCM is supported")
        channels, rate, frames = f.getnchannels(), f.getframerate(), f.getnframes()
        pcm = np.frombuffer(f.readframes(frames), dtype="<i2").reshape(-1, channels)
    return rate, pcm


def read_wav_folder(spark: SparkSession, root: str, extension: str = "wav") -> tuple[DataFrame, DataFrame]:
    """WAV files to one row per file and channel (samples as int16 / 32768),
    plus a report of files that could not be read (``path``, ``error``)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}")
             .option("recursiveFileLookup", True).load(root).select("path", "content"))

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = os.path.splitext(os.path.basename(path))[0]
                try:
                    rate, pcm = _parse_wav(content)
                    clip = int(name)
                    for ch in range(pcm.shape[1]):
                        s = pcm[:, ch].astype(np.float32) / np.float32(32768.0)
                        out.append((path, None, clip, ch, rate, len(s), s))
                except Exception as exc:
                    out.append((path, f"{type(exc).__name__}: {exc}", None, None, None, None, None))
            yield pd.DataFrame(out, columns=["path", "error", "clip_id", "channel", "rate", "n_samples",
                                             "samples"])

    parsed = files.mapInPandas(
        parse, f"path string, error string, {WAV_SCHEMA}").persist()
    rows = parsed.where(F.col("error").isNull()).select("clip_id", "channel", "rate", "n_samples", "samples")
    report = parsed.where(F.col("error").isNotNull()).select("path", "error")
    return rows, report
