"""Audio jobs: short-time power spectra per channel and frame."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.functions.kernels import spectrogram_frames
from tessera.sources.tables import read_table

FRAME, HOP = 256, 224


def spectrogram_rows(clips: DataFrame, frame: int = FRAME, hop: int = HOP) -> DataFrame:
    """One row per (clip, channel, frame) with the one-sided power spectral
    density of that frame.  Each channel is one input row, so a task holds one
    waveform at a time; channels shorter than a frame give no rows."""

    def run(batches):
        for pdf in batches:
            out = []
            for clip_id, channel, rate, samples in zip(pdf["clip_id"], pdf["channel"], pdf["rate"],
                                                       pdf["samples"]):
                psd = spectrogram_frames(np.asarray(samples, dtype=np.float64), int(rate), frame, hop)
                if len(psd):
                    out.append(pd.DataFrame({"clip_id": clip_id, "channel": channel,
                                             "frame": np.arange(len(psd), dtype=np.int32),
                                             "psd": list(psd)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return (clips.select("clip_id", "channel", "rate", "samples")
            .mapInPandas(run, "clip_id bigint, channel int, frame int, psd array<double>"))


def audio_spectrograms(spark: SparkSession, root: str) -> DataFrame:
    clips = read_table(spark, root, "audio_clips").dropDuplicates(["clip_id", "channel"])
    return spectrogram_rows(clips)


def clip_tensors(clips: DataFrame, frame: int = FRAME, hop: int = HOP) -> DataFrame:
    """Each clip's spectra as one ``[channels, frequencies, frames]`` tensor.

    One shuffle brings a clip's channels together.  Repeated channels count once.  A clip
    whose channels differ in their number of frames, or are shorter than one, gets no tensor.
    """
    def stack(clip: pd.DataFrame) -> pd.DataFrame:
        clip = clip.drop_duplicates("channel").sort_values("channel")
        spectra = [spectrogram_frames(np.asarray([] if samples is None else samples, dtype=np.float64), int(rate), frame, hop)
                   for rate, samples in zip(clip["rate"], clip["samples"])]
        frames = {len(psd) for psd in spectra}
        shape = values = None
        if len(frames) == 1 and frames != {0}:
            tensor = np.stack(spectra).transpose(0, 2, 1)
            shape, values = list(tensor.shape), tensor.ravel()
        return pd.DataFrame([[clip["clip_id"].iloc[0], clip["channel"].to_numpy(), shape, values]], columns=["clip_id", "channels", "shape", "values"])

    return clips.select("clip_id", "channel", "rate", "samples").groupBy("clip_id").applyInPandas(
        stack, "clip_id bigint, channels array<int>, shape array<int>, values array<double>")


def audio_clip_tensors(spark: SparkSession, root: str) -> DataFrame:
    """All channels' spectra of each clip as one channel-first tensor, the form in which audio enters a model."""
    return clip_tensors(read_table(spark, root, "audio_clips"))


AUDIO_SPECTROGRAMS_SQL = """
WITH a AS (SELECT DISTINCT ON (clip_id, channel) * FROM audio_clips WHERE len(samples) >= 256),
p AS (SELECT clip_id, channel, rate, (len(samples) - 256) // 224 AS fmax, unnest(samples) AS x,
             unnest(range(len(samples))) AS pos FROM a),
s AS (SELECT clip_id, channel, rate, f, pos - f * 224 AS n, CAST(x AS DOUBLE) AS x
      FROM p, (SELECT unnest([0, 1]) AS back) t, LATERAL (SELECT pos // 224 - back AS f)
      WHERE f >= 0 AND f <= fmax AND pos - f * 224 < 256),
m AS (SELECT *, x - avg(x) OVER (PARTITION BY clip_id, channel, f) AS xc,
             CASE WHEN n < 32 THEN 0.5 * (1 - cos(pi() * n / 32)) WHEN n > 224 THEN 0.5 * (1 - cos(pi() * (256 - n) / 32))
                  ELSE 1.0 END AS wn FROM s),
w2 AS (SELECT sum(wn * wn) AS w2 FROM (SELECT DISTINCT n, wn FROM m)),
d AS (SELECT clip_id, channel, any_value(rate) AS rate, f, k,
             sum(xc * wn * cos(2 * pi() * k * n / 256)) AS re, sum(xc * wn * sin(2 * pi() * k * n / 256)) AS im
      FROM m, (SELECT unnest(range(129)) AS k) kk GROUP BY clip_id, channel, f, k)
SELECT clip_id, channel, CAST(f AS INTEGER) AS frame,
  list((re * re + im * im) / (rate * w2) * CASE WHEN k BETWEEN 1 AND 127 THEN 2 ELSE 1 END ORDER BY k) AS psd
FROM d, w2 GROUP BY clip_id, channel, f
"""

AUDIO_CLIP_TENSORS_SQL = f"""
WITH f AS ({AUDIO_SPECTROGRAMS_SQL}),
c AS (SELECT clip_id, list(DISTINCT channel ORDER BY channel) AS channels FROM audio_clips GROUP BY clip_id),
n AS (SELECT clip_id, count(*) AS voiced, min(n) AS n, max(n) AS most FROM (SELECT clip_id, channel, count(*) AS n FROM f GROUP BY ALL) GROUP BY clip_id),
v AS (SELECT clip_id, list(x ORDER BY channel, k, frame) AS values FROM (SELECT clip_id, channel, frame, unnest(psd) AS x, unnest(range(129)) AS k FROM f) GROUP BY clip_id)
SELECT clip_id, channels, CASE WHEN voiced = len(channels) AND n = most THEN [len(channels), 129, n] END AS shape,
  CASE WHEN voiced = len(channels) AND n = most THEN values END AS values
FROM c LEFT JOIN n USING (clip_id) LEFT JOIN v USING (clip_id)
"""
